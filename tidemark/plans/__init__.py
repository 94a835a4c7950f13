"""Named table jobs.

Each job takes ``(spark, tables_dir)``, reads the tables it needs from that
folder (``<tables_dir>/<name>.parquet``) and returns a lazy DataFrame; jobs
that run a stream to its end first materialize their result under the
session's checkpoint folder.
"""
