"""Jobs that read the landed tables from a data folder and return a result.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet file
per landed table, and returns a DataFrame; the heavy lifting is in
``playstar.operators``, ``playstar.sources`` and ``playstar.streaming``.
"""
