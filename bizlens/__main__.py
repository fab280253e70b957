"""Run one job from the command line.

    python -m bizlens list
    python -m bizlens <job> <data_dir> [--out PATH] [--format parquet|csv] [--show N]

A job is any function ``job(spark, data_dir)`` of the ``bizlens.plans`` modules, called
with its business defaults. With ``--out`` the result is written there (replacing what
was at that path); otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from bizlens.plans import (baskets, codebook, identity, jobs, ledger, lifecycle, modelling,
                           propensity, usage)

MODULES = (propensity, baskets, identity, usage, ledger, codebook, lifecycle, modelling, jobs)


def available_jobs() -> dict:
    """Public plan functions whose first two parameters are (spark, data_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params[2:] if p.default is inspect.Parameter.empty]
            if len(params) >= 2 and [p.name for p in params[:2]] == ["spark", "data_dir"] \
                    and not required and inspect.signature(fn).return_annotation in (
                        "DataFrame", inspect.Parameter.empty):
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m bizlens")
    parser.add_argument("job")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.job == "list":
        for name, fn in registry.items():
            summary = (fn.__doc__ or "").strip().splitlines()
            print(f"{name}: {summary[0] if summary else ''}")
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error("give a job from `python -m bizlens list` and a data folder")
    from bizlens.session import build_session
    spark = build_session(f"bizlens-{args.job}")
    df = registry[args.job](spark, args.data_dir)
    if args.out:
        writer = df.write.mode("overwrite")
        (writer.option("header", True).csv(args.out) if args.format == "csv"
         else writer.parquet(args.out))
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
