"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame that
needs only the columns it names, so tables may carry any further columns, and a
ready-made job ``(spark, root) -> DataFrame`` over the stored tables.
"""
