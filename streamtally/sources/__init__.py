"""Readers for the input tables and streams, and output sinks."""
