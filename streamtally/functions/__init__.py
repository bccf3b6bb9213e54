"""Column expressions shared by all jobs. Every function takes and returns ``Column``."""
