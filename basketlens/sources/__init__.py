"""Table loading and readers for CSV, JSON and Parquet."""
