"""Data quality checks for the archive and its collectors, to run before relying on a result."""
