"""Data sources and sinks: files, the paginated rail service API, message brokers and databases."""
