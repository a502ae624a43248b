"""End-to-end jobs over the tables of a data folder.

Each job takes ``(spark, data_dir)`` and returns a DataFrame; the folder holds
one Parquet file per table (``sales_raw``, ``inventory_policy``, ...).
"""
