"""End-to-end jobs that read inputs, chain operators and write tables, models or reports."""
