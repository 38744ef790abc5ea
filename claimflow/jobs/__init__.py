"""Entry points that read the sources from a folder and run one job or report.

Each function takes a SparkSession and the folder holding one
``<table>.parquet`` per source, and returns a lazy DataFrame (or the table a
job published, read back).
"""
