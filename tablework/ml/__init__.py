"""Hold-out splits, a text classifier and label enrichment."""
