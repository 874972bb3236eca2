"""Run one job over a table folder and write its result as Parquet.

    python -m roamlens.plans.cli JOB BASE_DIR OUTPUT_PATH
    spark-submit --py-files roamlens.zip roamlens/plans/cli.py JOB BASE_DIR OUTPUT_PATH

JOB is any function name of ``roamlens.plans.queries`` (for example
``highest_rated_destinations`` or ``refresh_recommendation_table``).
The session comes from spark-submit; set ``spark.checkpoint.dir`` to a
shared folder for jobs that write intermediate tables.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from roamlens.plans import queries


def available_jobs() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if fn.__module__ == queries.__name__ and not name.startswith("_")
    )


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description="Run a roamlens job over a folder of tables.")
    parser.add_argument("job", choices=available_jobs())
    parser.add_argument("base_dir", help="folder holding ratings.parquet, destinations.parquet, ...")
    parser.add_argument("output_path", help="where to write the result (must not exist)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"roamlens-{args.job}").getOrCreate()
    getattr(queries, args.job)(spark, args.base_dir).write.parquet(args.output_path)


if __name__ == "__main__":
    main()
