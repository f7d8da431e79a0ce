"""End-to-end jobs. Each takes ``(spark, data_dir)``, where ``data_dir`` holds the input
tables as ``<name>.parquet``, and returns a DataFrame. Jobs that keep results (rejects,
factor tables, collections) write them under the folder named by ``spark.checkpoint.dir``.
"""
