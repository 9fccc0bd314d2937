"""Operators that prepare text for training language models.

Each module holds one operator on DataFrames and, at its end, a query
``(spark, data_dir)`` that applies it to a whole table.
"""
