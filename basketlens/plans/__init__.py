"""Analytic tables, quality suites and reports, exploration queries and the batch job."""
