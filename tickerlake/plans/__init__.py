"""End-to-end jobs. Each job function takes a SparkSession and the folder holding the
input tables (``<root>/<table>.parquet``) and returns the job's result DataFrame."""
