"""Run a job from the command line.

    python -m subledger JOB ROOT [--out PATH] [--master URL] [--show N]

JOB is the name of any job in ``subledger.plans`` (for example ``monthly_charges``
or ``monthly_billing_run``); ROOT is a folder of ``<table>.parquet`` entries or a
published snapshot. With ``--out`` the result is written as Parquet to a new
path; otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

from subledger import plans
from subledger.session import build_session


def find_job(name: str):
    for module_info in pkgutil.iter_modules(plans.__path__):
        if module_info.name == "common":
            # Shared helpers and defaults, not jobs.
            continue
        module = importlib.import_module(f"{plans.__name__}.{module_info.name}")
        job = getattr(module, name, None)
        if inspect.isfunction(job) and job.__module__ == module.__name__ and not name.startswith("_"):
            params = list(inspect.signature(job).parameters)
            if params[:2] == ["spark", "root"]:
                return job
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m subledger", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("root")
    parser.add_argument("--out", help="write the result as Parquet to this new path")
    parser.add_argument("--master", default=None, help="Spark master; omit to use the environment's")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = build_session(args.master) if args.master else build_session()
    result = job(spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
