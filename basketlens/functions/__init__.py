"""Column expressions: exact money sums, UTC calendar parts and business labels."""
