"""Jobs and reports, each implemented as a function that takes ``(spark, data_dir)``.

Jobs apply the operators to specific tables, periods and options. Each ``<area>_sql`` module holds
the DuckDB reference queries for ``<area>``, which the tests compare with the Spark output.
"""
