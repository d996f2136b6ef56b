"""Runnable jobs. Each takes a SparkSession and the folder holding the raw
tables (``<root>/<table>.parquet``) plus keyword parameters, and returns a lazy
DataFrame. Jobs that must write (silver, gold, catalog, reports, landing
folders, streaming checkpoints) write below the session's shared checkpoint
folder (``spark.checkpoint.dir``) or a folder passed in by the caller."""
