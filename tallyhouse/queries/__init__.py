"""Built-in queries, each of which runs a job or report against the tables in a data folder.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. The data folder is never modified.
Queries that write output also take ``out_dir``, which must not exist yet. If it is omitted, they
write to a scratch folder that is kept for the lifetime of the application.

The ``sql`` folder contains independent DuckDB SQL reference implementations of many queries, for testing.
"""
