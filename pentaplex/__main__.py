"""Run one job over a folder of landed tables and write its result as parquet.

    python -m pentaplex JOB DATA_DIR OUT_PATH [--work-dir DIR] [--master local[8]]

JOB is the name of a job function in one of the ``pentaplex.plans`` modules, for example
process_match_documents, player_spider or download_plan. Jobs that write tables of their own or keep
a checkpoint do so in --work-dir; a streaming job that runs again with the same one resumes. Without --master the session comes
from the environment (spark-submit); it must then name a shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from pyspark.sql import SparkSession

from pentaplex.session import configure

PLAN_MODULES = ["acquisition_queries", "match_queries", "process_queries", "metric_queries",
                "catalog_queries", "log_queries", "recovery_queries", "stream_queries"]


def find_job(name: str):
    for module in PLAN_MODULES:
        job = getattr(importlib.import_module(f"pentaplex.plans.{module}"), name, None)
        if callable(job) and getattr(job, "__module__", "").endswith(module) and not name.startswith("_"):
            return job
    raise SystemExit(f"no job named {name!r} in pentaplex.plans")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="pentaplex", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("out_path")
    parser.add_argument("--work-dir", default=None)
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    job = find_job(args.job)
    builder = SparkSession.builder.appName(f"pentaplex-{args.job}")
    if args.master:
        builder = builder.master(args.master).config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    configure(spark)
    settings = {"out_dir": args.work_dir} if args.work_dir else {}
    if settings and "out_dir" not in inspect.signature(job).parameters:
        raise SystemExit(f"{args.job} writes no tables of its own; leave out --work-dir")
    job(spark, args.data_dir, **settings).write.mode("overwrite").parquet(args.out_path)


if __name__ == "__main__":
    main()
