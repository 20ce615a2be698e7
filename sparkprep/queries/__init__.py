"""Predefined queries over a directory containing one `<table>.parquet` per table.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that persist data write to a new schema
or directory under `spark.checkpoint.dir`. The `*_SQL` constant after a query is an independent reference
implementation in DuckDB SQL, and the tests compare the two results.
"""
