"""Predefined queries: functions that take a SparkSession and a directory of input tables and return a DataFrame.

Queries that run a job write to a new scratch location and return the job's stored output. Each module has a
companion `<module>_sql.py` with equivalent DuckDB SQL, which the tests use to compute expected results.
"""
