"""The jobs. Each takes ``(spark, folder)`` and returns a lazy DataFrame.

Beside most jobs is a ``*_SQL`` constant stating the same result in DuckDB SQL
over views named after the tables; the tests compare the two.
"""
