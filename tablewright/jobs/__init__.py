"""Built-in jobs: each takes a SparkSession and a directory of ``<table>.parquet`` inputs.

A job returns its result as a DataFrame. Intermediate tables are written to a temporary warehouse
under ``spark.checkpoint.dir`` and exist for the lifetime of the Spark application. To keep them,
call the pipelines in ``tablewright.plans`` with your own warehouse.
"""
