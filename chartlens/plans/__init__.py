"""Batch jobs. Each takes a Spark session and the input table directory, and returns its main result.

Jobs that write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Reuse the same ``output_dir`` to persist state across runs.
"""
