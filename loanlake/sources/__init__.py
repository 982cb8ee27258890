"""Table readers, raw file parsing and sinks."""
