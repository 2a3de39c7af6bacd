"""Data sources: landing tables, raw downloads, zip archives and JSON responses."""
