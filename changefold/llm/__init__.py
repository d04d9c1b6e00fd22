"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface (DataFrames in,
DataFrames out) and, at its end, a ready-made job ``(spark, data_dir) ->
DataFrame`` over the tables ``documents``, ``pages``, ``labels``,
``benchmark`` or ``conversations``.
"""
