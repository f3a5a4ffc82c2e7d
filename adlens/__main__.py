"""Command line: run one job over a data folder and write its result as Parquet.

    python -m adlens list
    python -m adlens ingest_log_files --data hdfs:///adlog --set logs=hdfs:///incoming --out hdfs:///reports/ingest
    python -m adlens funnel_by_region --data hdfs:///adlog --out hdfs:///reports/funnel_by_region
    python -m adlens funnel_by_keys --data hdfs:///adlog --set keys=ispname,client --out hdfs:///reports/carriers

Jobs are the public functions of ``adlens.plans`` that take ``(spark,
data_dir)``; ``--set`` fills their further parameters. The result is written
with mode ``errorifexists``, so an existing output is never replaced.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable
from decimal import Decimal

from adlens.config import STATE_DIR_CONF
from adlens.plans import audiences, graphs, ingest, log_files, profiles, reports, responses, streams

JOB_MODULES = (log_files, reports, profiles, audiences, responses, ingest, graphs, streams)

#: How the text of a setting becomes a parameter, by the parameter's annotation.
READERS: dict[str, Callable] = {
    "str": str,
    "int": int,
    "bool": {"true": True, "false": False}.__getitem__,
    "Decimal": Decimal,
    "tuple[str, ...]": lambda text: tuple(text.split(",")),
}


def jobs() -> dict[str, Callable]:
    """Every job by name: public plan functions whose first parameters are (spark, data_dir)."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def job_parameters(job: Callable) -> dict[str, inspect.Parameter]:
    """The parameters of a job that the command line can set."""
    further = list(inspect.signature(job).parameters.values())[2:]
    return {p.name: p for p in further if p.annotation.removesuffix(" | None") in READERS}


def _pairs(parser: argparse.ArgumentParser, option: str, items: list[str]) -> dict[str, str]:
    for item in items:
        if "=" not in item:
            parser.error(f"{option} needs NAME=VALUE, got {item!r}")
    return dict(item.split("=", 1) for item in items)


def _arguments(parser: argparse.ArgumentParser, job: Callable, given: dict[str, str]) -> dict:
    known = job_parameters(job)
    out = {}
    for name, text in given.items():
        if name not in known:
            parser.error(f"this job has no parameter {name!r}; it has: {', '.join(known) or 'none'}")
        try:
            out[name] = READERS[known[name].annotation.removesuffix(" | None")](text)
        except (ValueError, KeyError, ArithmeticError):
            parser.error(f"{name} can't be {text!r}; it is a {known[name].annotation}")
    missing = [n for n, p in known.items() if p.default is p.empty and n not in out]
    if missing:
        parser.error(f"this job needs --set {missing[0]}=VALUE")
    return out


def main(argv: list[str] | None = None) -> int:
    known = jobs()
    parser = argparse.ArgumentParser(prog="python -m adlens", description="Run an adlens job.")
    parser.add_argument("job", help="job name, or 'list' to print the job names")
    parser.add_argument("--data", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="Parquet output path (must not exist)")
    parser.add_argument(
        "--set", action="append", default=[], metavar="NAME=VALUE",
        help="a parameter of the job, may repeat; lists are separated by commas",
    )
    parser.add_argument("--checkpoint-dir", help="shared checkpoint folder, if the session has none")
    parser.add_argument("--state-dir", help="folder where profile versions, the lookup cache and streams live on")
    parser.add_argument(
        "--conf", action="append", default=[], metavar="KEY=VALUE",
        help="extra Spark setting, may repeat; wins over the cluster defaults",
    )
    args = parser.parse_args(argv)

    if args.job == "list":
        for name in sorted(known):
            doc = (inspect.getdoc(known[name]) or "").splitlines()
            settable = "".join(f" [{p}]" for p in job_parameters(known[name]))
            print(f"{name:32s} {doc[0] if doc else ''}{settable}")
        return 0
    if args.job not in known:
        parser.error(f"unknown job {args.job!r}; try 'list'")
    if not args.data or not args.out:
        parser.error("--data and --out are required")
    arguments = _arguments(parser, known[args.job], _pairs(parser, "--set", args.set))
    extra = _pairs(parser, "--conf", args.conf)
    if args.state_dir:
        extra[STATE_DIR_CONF] = args.state_dir

    from adlens.session import cluster_session

    spark = cluster_session(f"adlens-{args.job}", checkpoint_dir=args.checkpoint_dir, **extra)
    known[args.job](spark, args.data, **arguments).write.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
