"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a general function on DataFrames plus the
job that applies it to the ``documents`` table of a data folder. Jobs take
``(spark, folder)`` and return a DataFrame.
"""
