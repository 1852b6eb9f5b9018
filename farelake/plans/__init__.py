"""Jobs: each reads the tables it needs from a folder, runs the operators and returns a DataFrame.

Every job takes ``(spark, root)``: ``root`` is a folder holding one Parquet table
per name (``<root>/fares.parquet`` and so on).  Jobs that write take an output
folder as well, defaulting to a fresh folder under ``spark.checkpoint.dir``.
"""
