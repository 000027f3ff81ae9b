"""Run one query over a folder of tables and print or save its result.

    python -m rxpulse --list
    python -m rxpulse top_products /data/warehouse
    python -m rxpulse channel_activity_weekly /data/warehouse --param channel="Clinic Talk Daily"
    python -m rxpulse lake_batch_load /data/warehouse --output /data/out/loaded

    python -m rxpulse lake_batch_load /data/warehouse --param lake=/data/raw/telegram_messages --param day=2025-03-01
    python -m rxpulse image_detection_job /data/warehouse --detector mymodels:build --param images=/data/photos --param channel=clinic

Parameters are passed as ``name=value`` (numbers are parsed; everything
else is a string).  ``--detector module:function`` names the function that
builds the object detector, for the queries that need one.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from rxpulse.plans import inspection, reporting, runs

MODULES = (reporting, inspection, runs)


def available(with_detector: bool = True) -> dict:
    """Query name -> entry point for every ``(spark, root, ...)`` function."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"] and (with_detector or "detector_factory" not in params):
                found[name] = fn
    return found


def _value(text: str):
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m rxpulse", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--param", action="append", default=[], help="name=value, repeatable")
    parser.add_argument("--detector", help="module:function that builds the object detector")
    parser.add_argument("--output", help="write the result as Parquet here instead of printing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the query names")
    args = parser.parse_args(argv)
    queries = available(args.list or bool(args.detector))
    if args.list or not args.query:
        print("\n".join(sorted(queries)))
        return 0
    if args.query not in queries or not args.root:
        parser.error(f"unknown query {args.query!r} or missing data folder")
    params = {k: _value(v) for k, v in (p.split("=", 1) for p in args.param)}
    if "detector_factory" in inspect.signature(queries[args.query]).parameters:
        module, _, function = args.detector.partition(":")
        params["detector_factory"] = getattr(importlib.import_module(module), function)
    from rxpulse.session import build_session
    spark = build_session(args.master, f"rxpulse {args.query}")
    df = queries[args.query](spark, args.root, **params)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(args.rows, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
