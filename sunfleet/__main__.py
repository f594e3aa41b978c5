"""Run one packaged job from the command line and store its result as Parquet.

    python -m sunfleet pending_alerts --data /data/fleet --out /out/pending --day 2025-05-28

Jobs are the functions of ``jobs``, ``cycles``, ``ingest`` and ``upkeep`` in
``sunfleet.plans`` that take ``(spark, data_dir)``.  ``--day``, ``--offset`` and
``--size`` are passed to jobs that accept them.  ``--set name=value`` passes any
other parameter, such as a search word or a report type:

    python -m sunfleet search_sites --data ... --out ... --set word=光電 --set distinguish=南
    python -m sunfleet list_files --data ... --out ... --set type_=月報 --set year=2024 --set page=1

The output folder must not exist yet.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from sunfleet.plans import cycles, ingest, jobs, upkeep
from sunfleet.session import build_session

MODULES = (jobs, cycles, ingest, upkeep)


def available() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            runnable = ([p.name for p in params[:2]] == ["spark", "data_dir"]
                        and all(p.default is not p.empty or p.kind is p.VAR_KEYWORD for p in params[2:]))
            if fn.__module__ == module.__name__ and not name.startswith("_") and runnable:
                found[name] = fn
    return found


def parameters(fn, given: list[str]) -> dict:
    """``name=value`` texts as arguments of ``fn``; whole numbers where it takes them, and nothing after = for none."""
    accepted = inspect.signature(fn).parameters
    free = any(p.kind is p.VAR_KEYWORD for p in accepted.values())
    out = {}
    for text in given:
        name, _, value = text.partition("=")
        if name not in accepted and not free:
            raise SystemExit(f"{fn.__name__} has no parameter {name}")
        kind = str(accepted[name].annotation) if name in accepted else "str"
        out[name] = None if not value else int(value) if "int" in kind else value
    return out


def main(argv: list[str] | None = None) -> None:
    jobs_by_name = available()
    parser = argparse.ArgumentParser(prog="python -m sunfleet", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs_by_name))
    parser.add_argument("--data", required=True, help="folder holding <table>.parquet")
    parser.add_argument("--out", required=True, help="Parquet folder for the result")
    parser.add_argument("--day", type=dt.date.fromisoformat)
    parser.add_argument("--offset", type=int)
    parser.add_argument("--size", type=int)
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    fn = jobs_by_name[args.job]
    accepted = inspect.signature(fn).parameters
    extra = {k: v for k, v in (("day", args.day), ("offset", args.offset), ("size", args.size))
             if v is not None and k in accepted} | parameters(fn, args.set)
    spark = build_session(master=args.master)
    fn(spark, args.data, **extra).write.parquet(args.out)


if __name__ == "__main__":
    main()
