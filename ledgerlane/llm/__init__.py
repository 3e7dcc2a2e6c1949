"""Training-data operators: language, quality, duplicates, contamination, tokens, sharding and search."""
