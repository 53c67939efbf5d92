"""Batch jobs, organized into one package per subject area.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame; dates and output
locations are additional, optional arguments. If ``output_dir`` is omitted, a job that writes tables
uses a new directory under ``spark.checkpoint.dir``. Jobs that can be expressed in plain SQL have an
equivalent ``.sql`` file of the same name alongside them.
"""
