"""Structured Streaming jobs. Each reads from a directory, resumes from its checkpoint and is idempotent on replay."""
