"""Reusable DataFrame operators: filters, joins, sorts and top-k, quality checks."""
