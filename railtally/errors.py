"""Exceptions raised by railtally."""


class ConfigurationError(Exception):
    """A required setting, secret or input is missing or invalid."""


class FetchError(Exception):
    """A rail service request failed. The message gives the cause but never the service key."""


class ConflictError(Exception):
    """Two jobs tried to write the same rows concurrently. The failed job is safe to retry."""
