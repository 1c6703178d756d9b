"""Text corpus preparation for language model training: extract, filter, deduplicate and pack."""
