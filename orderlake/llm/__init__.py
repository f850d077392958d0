"""Training-data operators for large text corpora.

Each module holds one operator and a ``(spark, root)`` job that applies it to
the tables under ``root``.  Nothing else in the library imports this package.
"""
