"""Founder retention jobs.

Every job is a function that takes ``(spark, source)`` and returns a DataFrame. Jobs that write files also take
an ``output`` directory, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
