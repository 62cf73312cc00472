"""Incremental loading of transaction files as they land."""
