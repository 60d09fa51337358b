"""Reports bound to a folder of Parquet tables.

Each function takes ``(spark, tables_dir)``, reads the tables it needs from
``<tables_dir>/<name>.parquet`` and returns the report as a DataFrame.
"""
