"""Domain jobs built from the generic operators.

Every job takes a SparkSession and the folder that holds the raw Parquet
tables, and returns a DataFrame; jobs that persist a table write it to the
warehouse folder and return the stored table.
"""
