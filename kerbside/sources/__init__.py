"""Readers and writers for raw source files, the archive and warehouse tables."""
