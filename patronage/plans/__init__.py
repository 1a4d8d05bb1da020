"""Jobs: each takes a Spark session and the folder holding the input tables.

A job reads ``<data_dir>/<table>.parquet``, runs its operators, writes what it
must store under the session's workspace (``spark.checkpoint.dir``) and
returns its result as a DataFrame.
"""
