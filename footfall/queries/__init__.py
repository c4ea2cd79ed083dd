"""Predefined analytics queries over a directory of input tables.

Every public function takes ``(spark, tables)`` and returns a DataFrame. Queries that persist data write it to a
new directory under ``spark.checkpoint.dir`` and read their result back from there. The ``*_sql`` modules contain
equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
