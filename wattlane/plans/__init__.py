"""Jobs: each reads the tables of one data folder and runs a chain of operators.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the tables as
``<name>.parquet``, and returns a DataFrame. Many modules also carry a DuckDB
statement over the raw tables stating the same result, used as a reference in
tests.
"""
