"""Run one named job and write its result: ``python -m tallyml JOB DATA_DIR OUTPUT``.

``JOB`` is any job of ``tallyml.plans`` (for example ``word_counts_top30``,
``census_preparation`` or ``model_comparison_job``); ``DATA_DIR`` holds the
input tables as ``<name>.parquet``; the result is written as parquet to the
new folder ``OUTPUT``. ``--list`` prints the job names; ``--explain`` prints
the job's formatted physical plan instead of running it (``OUTPUT`` is then
not needed).
"""

from __future__ import annotations

import argparse
import inspect

from tallyml.plans import census_jobs, evaluation_jobs, model_jobs, text_jobs
from tallyml.session import build_session

_MODULES = (text_jobs, census_jobs, evaluation_jobs, model_jobs)


def jobs() -> dict:
    """Every public ``(spark, data_dir)`` job function of the plans modules."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"] and fn.__annotations__.get("return") == "DataFrame":
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tallyml", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    parser.add_argument("--explain", action="store_true", help="print the physical plan instead of running")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        print("\n".join(sorted(available)))
        return
    if not (args.job and args.data_dir and (args.output or args.explain)):
        parser.error("JOB, DATA_DIR and OUTPUT are required")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = build_session(master=args.master, app_name=f"tallyml-{args.job}")
    try:
        result = available[args.job](spark, args.data_dir)
        if args.explain:
            result.explain("formatted")
        else:
            result.write.parquet(args.output)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
