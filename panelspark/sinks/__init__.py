"""Data sinks: warehouse tables with atomic commits, and the shared scratch directory."""
