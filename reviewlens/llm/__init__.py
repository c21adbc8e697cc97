"""Operators that prepare large text collections for training language models.

Each module holds one operator with a DataFrame interface and a job of
``(spark, tables_dir)`` that applies it to a whole table. Nothing else in the library
imports this subpackage.
"""
