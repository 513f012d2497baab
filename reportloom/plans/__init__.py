"""End-to-end jobs. Each takes ``(spark, data_dir)`` and returns its result as a DataFrame.

Jobs that write tables also take ``out_dir`` and return rows read back from their output.
If ``out_dir`` is omitted, they write to a new directory under ``spark.checkpoint.dir``.
"""
