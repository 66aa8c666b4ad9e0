"""Table operators: keyed changes, merges, numbering, prefix sums and validation."""
