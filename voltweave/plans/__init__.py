"""Job execution helpers: lineage truncation, size checks and concurrent writes."""
