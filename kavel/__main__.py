"""Command line: run a register job over a folder of landing tables.

    python -m kavel list
    python -m kavel run building_locality_pairs --base /data/landing --out /data/out/pairs
    python -m kavel publish --base /data/landing --target /data/register [--resume | --add]

``run`` writes the job's result as zstd Parquet to ``--out`` (or shows the
first rows when no output is given). The session comes from the environment
(``spark-submit`` settings on a cluster, a local session otherwise).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from kavel.plans import jobs


def _job_names() -> list[str]:
    names = []
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        params = inspect.signature(fn).parameters
        given = [p for p, what in params.items() if what.default is what.empty]
        if given == ["spark", "base"]:
            names.append(name)
    return sorted(names)


def _session() -> SparkSession:
    """The submitted session when run under spark-submit, else a local one."""
    from pyspark import SparkConf

    if SparkConf().contains("spark.master"):
        return SparkSession.builder.appName("kavel").getOrCreate()
    from kavel.session import local_session

    return local_session()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="kavel")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--base", required=True, help="folder of landing tables")
    run.add_argument("--out", help="folder to write the result to")
    pub = sub.add_parser("publish", help="load and write the published register tables")
    pub.add_argument("--base", required=True)
    pub.add_argument("--target", required=True)
    how = pub.add_mutually_exclusive_group()
    how.add_argument("--resume", action="store_true", help="go on with a full publication that stopped")
    how.add_argument("--add", action="store_true", help="add the extract files that came since the last publication")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(_job_names()))
        return
    spark = _session()
    if args.command == "publish":
        from kavel.plans import publish

        if args.add:
            publish.publish_new_files(spark, args.base, args.target).show()
        else:
            publish.publish_register(spark, args.base, args.target, resume=args.resume).show()
        return
    if args.job not in _job_names():
        parser.error(f"unknown job {args.job!r}")
    result = getattr(jobs, args.job)(spark, args.base)
    if args.out:
        result.write.mode("overwrite").option("compression", "zstd").parquet(args.out)
    else:
        result.show(20, truncate=80)


if __name__ == "__main__":
    main()
