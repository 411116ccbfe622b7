"""Run one rotaflow job from the command line, for example under spark-submit.

    spark-submit --py-files rotaflow.zip -m rotaflow.cli rotation_daily \\
        --root /data/market --out /data/out/rotation_daily --param days=365

The job is looked up by name in ``rotaflow.plans``; ``--param name=value``
pairs are passed to it (integers are converted). The result is written as
Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

PLAN_MODULES = ["minute", "daily", "reference", "requests", "rotation", "responses", "batch",
                "exports", "loads"]


def available_jobs() -> dict:
    """Job name -> function, for every public plan function taking (spark, root, ...)."""
    jobs = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"rotaflow.plans.{name}")
        for fname, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not fname.startswith("_"):
                if list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]:
                    jobs[fname] = fn
    return jobs


def _value(text: str):
    try:
        return int(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="job name, e.g. rotation_daily")
    parser.add_argument("--root", required=True, help="folder holding the <table>.parquet datasets")
    parser.add_argument("--out", required=True, help="output folder for the result (Parquet)")
    parser.add_argument("--param", action="append", default=[], help="name=value job parameter")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; known: {', '.join(sorted(jobs))}")
    params = dict(p.split("=", 1) for p in args.param)
    from rotaflow.session import build_session
    spark = build_session(app_name=f"rotaflow-{args.job}")
    result = jobs[args.job](spark, args.root, **{k: _value(v) for k, v in params.items()})
    result.write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
