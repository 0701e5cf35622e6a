"""Operators that clean text for the training of language models.

Each module holds one operator as a function over DataFrames, and below it
the job of (spark, tables_dir) that applies it to a stored table.
"""
