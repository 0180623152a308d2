"""Jobs and queries assembled from sources and operators.

Each query function takes ``(spark, data_dir)`` where ``data_dir`` holds the
input tables as ``<name>.parquet``, and returns a DataFrame.  Queries that
write tables or keep stream state do so under a fresh folder inside the
session's ``spark.checkpoint.dir``.
"""
