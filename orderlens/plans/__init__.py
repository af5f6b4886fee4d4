"""Jobs: read the shop's tables from a folder and compose operators.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds the tables as
``<name>.parquet``, and returns a DataFrame.
"""
