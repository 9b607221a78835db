"""Preparing text corpora for language-model training.

Each module holds one operation as a function over DataFrames; ``queries``
applies them to whole tables.  Operations that look at texts run in Python
workers on Arrow batches, everything that gathers rows is a Spark join,
aggregation or sort.
"""
