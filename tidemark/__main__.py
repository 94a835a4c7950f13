"""Run a named table job and write its result.

    spark-submit --py-files tidemark.zip tidemark/__main__.py quotes.period_averages /data/tables /data/out/averages
    python -m tidemark text.word_count_top_k /data/tables /data/out/top --format json

``JOB`` is ``module.function`` under :mod:`tidemark.plans`; the function
takes ``(spark, tables_dir)`` and returns a DataFrame, which is written to
``OUT`` as parquet (default) or JSON lines.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="tidemark", description=__doc__.splitlines()[0])
    p.add_argument("job", help="module.function under tidemark.plans, e.g. quotes.period_averages")
    p.add_argument("tables_dir", help="folder holding <name>.parquet tables")
    p.add_argument("out", help="output folder")
    p.add_argument("--format", choices=["parquet", "json"], default="parquet")
    args = p.parse_args(argv)
    module, _, name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"tidemark.plans.{module}"), name)
    spark = SparkSession.builder.appName(f"tidemark {args.job}").getOrCreate()
    job(spark, args.tables_dir).write.mode("overwrite").format(args.format).save(args.out)


if __name__ == "__main__":
    main()
