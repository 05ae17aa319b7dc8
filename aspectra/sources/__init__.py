"""Table schemas, readers and writers, and the raw review feed parser."""
