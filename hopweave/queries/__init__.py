"""Built-in queries over a dataset directory, each a function of ``(spark, data_dir)``.

If a query can be expressed in SQL, its function is followed by a DuckDB reference statement with
the same name in uppercase and a ``_SQL`` suffix. The tests compare the results of the two.
"""
