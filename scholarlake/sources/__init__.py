"""Table schemas, readers, writers and publishing."""
