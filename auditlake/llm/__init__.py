"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames plus a ``*_job(spark, source_dir)``
function that applies it to a landed table. Nothing else in the library imports
this subpackage.
"""
