"""Data preparation, reconciliation and access auditing on Spark DataFrames."""

__version__ = "0.1.0"
