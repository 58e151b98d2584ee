"""Column-level building blocks: exact sums, text pieces, number names."""
