"""End-to-end jobs that read sources and persist results. A scheduler runs them via `python -m sparkprep`."""
