"""Operators that prepare web-scale text for training language models.

Every module holds one operator and a thin job ``(spark, root) -> DataFrame``
that applies it to a whole table under ``root``.  Nothing else in the library
imports this package.
"""
