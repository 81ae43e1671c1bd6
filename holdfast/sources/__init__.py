"""Table sources and sinks: declared schemas, folders and catalogs, CSV and versioned tables."""
