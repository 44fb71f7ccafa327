"""Predefined queries: each takes a SparkSession and an input folder and returns one DataFrame.

Queries that modify tables write to a new store in shared storage and never modify their input. Each query
module has a companion `*_sql` module with equivalent DuckDB SQL, which the tests use as a reference.
"""
