"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general DataFrame interface and the job
``(spark, root) -> DataFrame`` that applies it to a folder of tables. Nothing
outside this subpackage imports it.
"""
