"""Jobs.  Each ``*_job(spark, root, ...)`` reads the input tables stored under
``root`` (``<root>/<table>.parquet``) and returns a DataFrame; jobs that write
tables take ``out_dir`` (a fresh folder under the output root when omitted).
The DataFrame-level functions beside them take and return DataFrames."""
