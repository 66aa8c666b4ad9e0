"""End-to-end jobs, one module per domain; each public job takes (spark, folder) and returns a DataFrame."""
