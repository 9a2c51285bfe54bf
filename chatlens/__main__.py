"""Command line: run one job over a folder of tables and write its result.

    python -m chatlens list
    python -m chatlens run recent_conversations --root /data/chat --out /data/out/chat_list
"""

from __future__ import annotations

import argparse
import sys

from chatlens.plans import accounts, reads, sending, socket, store
from chatlens.streaming import jobs as streams


def available_jobs() -> dict:
    """Job name -> function of (spark, root), from the plan and stream modules."""
    found = {}
    for module in (reads, accounts, sending, socket, store, streams):
        for name in dir(module):
            if name.endswith("_job"):
                found[name[:-4]] = getattr(module, name)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="chatlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("--root", required=True, help="folder with one table per name")
    run.add_argument("--out", required=True, help="folder to write the result to")
    run.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    run.add_argument("--partitions", default="200", help="shuffle partitions (adaptive execution "
                     "merges small ones)")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see `python -m chatlens list`")
    from chatlens.session import build_session

    spark = build_session(args.master, shuffle_partitions=int(args.partitions))
    jobs[args.job](spark, args.root).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
