"""Table readers, declared schemas and file exports."""
