"""Bronze schemas and scans, CSV landing, and table sinks."""
