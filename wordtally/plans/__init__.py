"""Ready-made jobs over the stored tables, one function per result.

Each job takes a SparkSession and the folder holding the tables (one
Parquet table per name) and returns a DataFrame.  Streaming jobs run to the
end of the stored input and return what their sink wrote.
"""
