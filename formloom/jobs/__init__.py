"""Ready-to-run jobs that read from a directory of input tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write also take ``store``, the
warehouse root path, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
