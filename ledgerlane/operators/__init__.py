"""DataFrame -> DataFrame transforms: cleaning, features, gold aggregates, reports."""
