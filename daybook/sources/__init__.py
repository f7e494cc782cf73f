"""Data sources and sinks: datasets, the weather API, and typed tables."""
