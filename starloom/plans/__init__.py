"""Batch jobs.

Each job has two parts: a DataFrame transformation that holds the logic, and a thin entry point
taking ``(spark, tables_dir)`` that runs it on a directory of input tables. A ``.sql`` file of the
same name defines the expected result in DuckDB SQL, and the tests compare the two.
"""
