"""Job entry points, `(spark, data_dir) -> DataFrame`, that run on a folder of raw feeds and deliveries.

Each call starts from the raw data and plans only the tables and columns that it needs. Jobs that persist
tables write to their `output` folder, or to a scratch folder if none is given. To run multiple queries
against one refresh, pass a persisted layer to the functions in `tillstar.analytics` instead.

The `sql` folder holds DuckDB reference queries for the exact results; the tests compare the two implementations.
"""
