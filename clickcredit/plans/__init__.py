"""Named end-to-end jobs.

Every job takes a ``SparkSession`` and the folder holding the landed tables
(``<root>/<table>.parquet``) and returns the job's result as a DataFrame.
Jobs that write tables take an optional output folder; by default they write
below the shared folder named by ``spark.checkpoint.dir``.
"""
