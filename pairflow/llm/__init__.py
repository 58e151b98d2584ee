"""Preparation of text corpora for language-model training.

Each module holds one operator as a function from DataFrame to DataFrame and
a job of ``(spark, tables_dir)`` that applies it to a whole stored table.
"""
