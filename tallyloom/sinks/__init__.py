"""Writers: whole-table replacement, appends, per-batch idempotent writes and JDBC."""
