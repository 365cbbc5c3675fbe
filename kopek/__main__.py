"""Run one job from the command line.

    python -m kopek <job> <folder of tables> [--show N] [--out PATH] [--master URL]

Without ``--out`` the first N rows are printed; with it the whole result is
written as Parquet to PATH (which must not exist yet).  ``python -m kopek
--list`` prints the job names.  The exit status is 1 when the quality gate
(``dq_gate``) finds a violated rule, so a scheduler stops there.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from kopek import jobs


def _job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if not name.startswith("_") and fn.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m kopek", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", default=None, help="write the result as Parquet here")
    parser.add_argument("--master", default=None, help="Spark master; default: as submitted")
    parser.add_argument("--list", action="store_true", help="print the job names")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(_job_names()))
        return 0
    if args.job not in _job_names() or not args.tables:
        parser.error(f"give a job ({', '.join(_job_names()[:5])}, ...) and a folder of tables")
    from kopek.session import build_session
    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    gate_failed = args.job == "dq_gate" and not result.where("failed").isEmpty()
    return 1 if gate_failed else 0


if __name__ == "__main__":
    sys.exit(main())
