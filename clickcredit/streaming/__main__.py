"""Start the attribution app: both event sinks and the attributed checkouts.

    python -m clickcredit.streaming --users <parquet> [--changes <parquet>] --out <folder> (--servers <brokers> | --folder <envelopes>)

Results are written below ``--out``, beside the checkpoints that a restart
continues from.  With ``--changes``, the users' change feed, each checkout gets
the name valid when it arrived, and late events count.  With ``--once`` the app
stops when it has read what is there, and leaves the whole table of attributions
in ``<out>/attributed``.
"""

from __future__ import annotations

import argparse
import sys

from clickcredit.operators.dimensions import name_history
from clickcredit.session import build_session
from clickcredit.sinks.keyed import stored
from clickcredit.streaming.jobs import attributed_checkouts, run_app
from clickcredit.streaming.sources import topic_source


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m clickcredit.streaming", description=__doc__.splitlines()[0])
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--servers", help="Kafka brokers that hold the topics")
    source.add_argument("--folder", help="folder of envelope files to read instead of Kafka")
    parser.add_argument("--users", required=True, help="Parquet table with id and username, read anew for every micro-batch")
    parser.add_argument("--changes", help="Parquet table of changes to the users, read anew for every micro-batch")
    parser.add_argument("--out", required=True, help="folder of the result tables and checkpoints")
    parser.add_argument("--lookback", type=int, default=30, help="minutes between a click and the checkouts it can win")
    parser.add_argument("--every", default="10 seconds", help="time between micro-batches")
    parser.add_argument("--once", action="store_true", help="stop after what is there now")
    args = parser.parse_args(argv)

    spark = build_session(app_name="clickcredit-streaming")
    out = args.out.rstrip("/")
    users_of = lambda: spark.read.parquet(args.users).select("id", "username")
    names_of = (lambda: name_history(users_of(), spark.read.parquet(args.changes))) if args.changes else None
    queries = run_app(
        lambda: topic_source(spark, ["clicks", "checkouts"], servers=args.servers, folder=args.folder), out, users_of, names_of,
        {"availableNow": True} if args.once else {"processingTime": args.every}, args.lookback)
    if args.once:
        for query in queries.values():
            query.awaitTermination()
        stored(attributed_checkouts(spark, out, exact=bool(args.changes)), f"{out}/attributed")
    else:
        spark.streams.awaitAnyTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
