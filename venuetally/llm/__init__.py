"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface and a thin query of
``(spark, tables_dir)`` that applies it to a whole table.
"""
