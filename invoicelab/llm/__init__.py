"""Operators that prepare a training corpus: clean, deduplicate, mask, encode, pack and search.

Each operator takes DataFrames and returns DataFrames; beside it stands a
function ``(spark, tables_dir) -> DataFrame`` that runs it over a folder of
tables.
"""
