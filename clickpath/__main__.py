"""Run one job from the command line and store its result as Parquet.

    spark-submit --py-files clickpath.zip --conf spark.checkpoint.dir=hdfs:///shared/clickpath \\
        clickpath/__main__.py export_events /data/exports/2024-03 --output /data/out/pages

or ``python -m clickpath ...`` with a local Spark.  ``--set`` gives a parameter of
the job, lists with commas: ``--set start=20240301000000 --set user_ids=7,42``.  The result is written by
the executors to ``--output``; nothing is collected to the Spark driver.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from clickpath.plans import events, export, identity, messages, stores

MODULES = (events, identity, export, stores, messages)


def _is_job(module, name: str, value) -> bool:
    """A public function of ``module`` called as ``(spark, data_dir)``, other parameters defaulted."""
    if name.startswith("_") or not inspect.isfunction(value) or value.__module__ != module.__name__:
        return False
    params = list(inspect.signature(value).parameters.values())
    if [p.name for p in params[:2]] != ["spark", "data_dir"]:
        return False
    return all(p.default is not inspect.Parameter.empty for p in params[2:])


def job_names() -> list[str]:
    """Every job ``(spark, data_dir) -> DataFrame`` of the plans modules."""
    return sorted({n for m in MODULES for n, v in vars(m).items() if _is_job(m, n, v)})


def find_job(name: str):
    for module in MODULES:
        value = getattr(module, name, None)
        if value is not None and _is_job(module, name, value):
            return value
    raise SystemExit(f"unknown job {name!r}; one of: {', '.join(job_names())}")


def job_settings(job, pairs: list[str]) -> dict[str, object]:
    """``name=value`` pairs as arguments of ``job``, in the type that its signature declares."""
    params = dict(list(inspect.signature(job).parameters.items())[2:])
    settings: dict[str, object] = {}
    for pair in pairs:
        name, given, value = pair.partition("=")
        if not given or name not in params:
            raise SystemExit(f"cannot set {pair!r}; {job.__name__} takes: {', '.join(params) or 'nothing'}")
        declared = str(params[name].annotation)
        settings[name] = value.split(",") if declared.startswith("list") else int(value) if declared == "int" else value
    return settings


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="clickpath", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, for example export_events")
    parser.add_argument("data_dir", help="folder holding the exported tables")
    parser.add_argument("--output", required=True, help="where to store the result (Parquet)")
    parser.add_argument("--mode", default="errorifexists", help="save mode for the output")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    settings = job_settings(job, args.set)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"clickpath {args.job}").getOrCreate()
    job(spark, args.data_dir, **settings).write.mode(args.mode).parquet(args.output)


if __name__ == "__main__":
    main(sys.argv[1:])
