"""Table readers, schemas and file sinks."""
