"""Column expressions shared by the operators: CSV fields, strict casts, JSON checks, text rules."""
