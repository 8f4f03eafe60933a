"""DataFrame -> DataFrame building blocks: validation, deduplication, reports."""
