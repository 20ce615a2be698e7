"""Data profiling, quality rules and reconciliation. Results are returned as rows; only `enforce` fails a job."""
