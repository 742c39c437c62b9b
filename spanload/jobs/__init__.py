"""Ready-made jobs over the loader's tables.

Each job takes a SparkSession and the folder that holds the tables as
``<name>.parquet`` and returns a DataFrame. Where a job's result can be stated
in SQL, the statement sits beside it as a constant ending in ``_SQL``, written
for DuckDB over the same tables, and the tests compare the two.
"""
