"""Named queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is the folder holding the input tables as ``<name>.parquet``.
"""
