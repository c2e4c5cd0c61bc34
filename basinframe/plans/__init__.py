"""Batch jobs, organised by domain.

A job takes ``(spark, data_dir)`` and returns its result as a DataFrame. Jobs that also publish
artifacts accept an ``output_dir``, which defaults to a new subdirectory of the shared directory.
Each job's DataFrame transformations are defined alongside it for reuse on other inputs.
"""
