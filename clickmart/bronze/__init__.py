"""Bronze layer maintenance: data profiling, ingestion monitoring, abuse detection and compaction."""
