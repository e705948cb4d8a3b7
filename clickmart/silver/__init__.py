"""Silver layer: blacklist filtering, type casting, validation and deduplication of raw events."""
