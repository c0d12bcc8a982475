"""The named jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is the folder holding the input tables as ``<name>.parquet``.
Jobs that write tables put them in a new folder under the session's
``spark.checkpoint.dir``.
"""
