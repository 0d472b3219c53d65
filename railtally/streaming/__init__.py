"""Structured Streaming jobs. Each resumes from its own checkpoint."""
