"""End-to-end jobs. Each subject module has functions over DataFrames and, for every job, a
``*_job(spark, data_dir)`` entry point that reads the stored tables from ``data_dir``."""
