"""Built-in analyses of a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Each module has a companion ``*_sql.py`` with equivalent DuckDB queries that tests compare against.
"""
