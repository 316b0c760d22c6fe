"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator: a function from DataFrames to a DataFrame with the
operator's own results, and next to it a small ``(spark, tables_dir)`` job that applies it
to the corpus tables. Nothing else in the library imports this subpackage.
"""
