"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general DataFrame interface, and a job
``*_job(spark, data_dir)`` that applies it to a whole table of ``data_dir``.
"""
