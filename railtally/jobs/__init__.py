"""Batch jobs that publish messages or update stored tables. All are safe to rerun."""
