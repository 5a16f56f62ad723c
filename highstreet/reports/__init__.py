"""Reports with exact results. Each takes a SparkSession and a directory of Parquet tables."""
