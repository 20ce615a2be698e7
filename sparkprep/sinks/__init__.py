"""Idempotent writers for tables, files, workbooks and databases. Reruns do not create duplicates."""
