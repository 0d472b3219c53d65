"""Column expressions for rail data: timestamps, times of day, delays, status messages and JSON."""
