"""Run one fleetlens job and write its result.

    spark-submit --py-files fleetlens.zip fleetlens/__main__.py vm_cpu_enriched /data/telemetry /data/out/cpu \\
        --param as_of="2026-05-05 00:15:00" --format parquet
    python -m fleetlens vm_cpu_enriched /data/telemetry /data/out/cpu

Jobs are the public functions of ``fleetlens.plans`` taking ``(spark, root, ...)``;
``--param name=value`` sets a keyword argument (times as text, numbers where the
job's default is a number). Jobs that look back from a point in time, ``as_of``,
look back from now if it isn't given. One VM is chosen with ``--param targets=<id>``.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from fleetlens.functions.timeutil import to_datetime
from fleetlens.plans import graph_jobs, inventory_jobs, meter_jobs, rule_jobs
from fleetlens.session import build_session


def jobs() -> dict:
    found = {}
    for module in (meter_jobs, graph_jobs, rule_jobs, inventory_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def keyword_arguments(job: Callable, given: list[str]) -> dict:
    """``name=value`` texts as keyword arguments of a job, with the type of a numeric default."""
    known = inspect.signature(job).parameters
    found = {}
    for name, value in (text.split("=", 1) for text in given):
        if name not in known:
            raise ValueError(f"{job.__name__} has no parameter {name}")
        default = known[name].default
        found[name] = type(default)(value) if type(default) in (int, float) else value
    if "as_of" in known:  # one reading of the clock for all parts of the job
        found["as_of"] = to_datetime(found.get("as_of"))
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fleetlens", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("root", help="folder holding the <table>.parquet inputs")
    parser.add_argument("output", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--param", action="append", default=[], help="keyword argument name=value")
    args = parser.parse_args(argv)
    job = jobs()[args.job]
    spark = build_session()
    df = job(spark, args.root, **keyword_arguments(job, args.param))
    df.write.mode("overwrite").format(args.format).save(args.output)


if __name__ == "__main__":
    main()
