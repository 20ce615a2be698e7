"""Readers for files, workbooks, tables and databases. Bad records are never silently dropped."""
