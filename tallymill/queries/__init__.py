"""Predefined queries that run the operators, jobs and streams on a folder of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Any files it writes go to the
scratch folder. Where the result can be expressed in plain SQL, a ``*_SQL`` constant next to the
query holds the DuckDB equivalent, and the tests compare the two.
"""
