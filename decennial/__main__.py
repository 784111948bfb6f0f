"""Run one named job and write its rows as Parquet.

    python -m decennial JOB INPUT_FOLDER OUTPUT_PATH [--master URL] [--list]

INPUT_FOLDER holds the delivered tables (geo_lines.parquet, ...). On a
cluster, pass the master through spark-submit and set spark.checkpoint.dir
to shared storage.
"""

from __future__ import annotations

import argparse
import sys

from pyspark import SparkConf

from decennial import queries
from decennial.session import build_session


def job_names() -> list[str]:
    return sorted(n for n in dir(queries) if not n.startswith("_")
                  and callable(getattr(queries, n))
                  and getattr(getattr(queries, n), "__module__", "") == "decennial.queries")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m decennial", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("input_folder", nargs="?")
    parser.add_argument("output_path", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.input_folder or not args.output_path:
        parser.error("need a known JOB, INPUT_FOLDER and OUTPUT_PATH (see --list)")
    # Without --master, keep the one spark-submit configured, else run locally.
    master = args.master or SparkConf().get("spark.master", None) or "local[*]"
    spark = build_session(master)
    df = getattr(queries, args.job)(spark, args.input_folder)
    df.write.mode("overwrite").parquet(args.output_path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
