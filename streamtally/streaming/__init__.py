"""Structured Streaming jobs that run the operators of ``streamtally.plans`` on streams.

Every job takes a streaming DataFrame (from any reader in ``sources.streams``), output
folders and a checkpoint folder, and returns the started ``StreamingQuery``. Progress and
operator state live in the checkpoint, so a stopped query resumes where it left off, and
every sink writes a micro-batch under its ``batch_id`` so that a replayed micro-batch
replaces what its first attempt wrote.
"""
