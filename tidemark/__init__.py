"""tidemark: change-data and stream analytics on Spark DataFrames.

The package turns database change feeds into typed change records, keeps
derived tables (quote mirrors, period averages) current from those changes,
raises threshold alerts, counts words and keyed events over time windows,
answers declarative table lookups and flattens nested JSON reports.

Layout:

* ``sources``   -- readers for tables, topic records and text lines.
* ``functions`` -- Column expressions (tokenizing, dates, JSON envelopes).
* ``operators`` -- DataFrame -> DataFrame transforms; batch and streaming.
* ``sinks``     -- text, upsert and audit writers.
* ``streaming`` -- long-running jobs built on Structured Streaming.
* ``plans``     -- named table jobs: each takes ``(spark, tables_dir)`` and
  returns a DataFrame over the tables found in that folder.
"""

__version__ = "0.1.0"
