"""Readers and writers: warehouse tables, the JSON lake, image listings and result files."""
