"""Run one of the game-log streams from the command line.

    python -m scorebook.streaming batter_daily LANDING OUTPUT CHECKPOINT [--every "1 minute"]

Streams: ``batter_daily`` and ``pitcher_daily`` append documents to OUTPUT;
``batting_totals`` and ``pitching_totals`` append changed totals to the
change log OUTPUT; ``publish_batter_daily`` and ``publish_pitcher_daily`` keep
the documents in the keyed store at OUTPUT.  Without ``--every`` the stream processes what has landed
and stops, which suits a scheduled run; with it, it keeps running.
"""

from __future__ import annotations

import argparse
import sys

from scorebook.plans.batting import batter_game_documents, season_batting_totals
from scorebook.plans.pitching import pitcher_appearance_documents, season_pitching_totals
from scorebook.streaming.daily import start_documents_stream
from scorebook.streaming.publish import start_publishing_stream
from scorebook.streaming.totals import start_totals_stream

STREAMS = {
    "batter_daily": (start_documents_stream, batter_game_documents, "batter_games"),
    "pitcher_daily": (start_documents_stream, pitcher_appearance_documents, "pitcher_games"),
    "batting_totals": (start_totals_stream, season_batting_totals, "batter_games"),
    "pitching_totals": (start_totals_stream, season_pitching_totals, "pitcher_games"),
    "publish_batter_daily": (start_publishing_stream, batter_game_documents, "batter_games"),
    "publish_pitcher_daily": (start_publishing_stream, pitcher_appearance_documents, "pitcher_games"),
}


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="scorebook.streaming", description=__doc__.split("\n")[0])
    parser.add_argument("stream", choices=sorted(STREAMS))
    parser.add_argument("landing", help="folder where game-line Parquet files land")
    parser.add_argument("output", help="document sink, totals change log or store")
    parser.add_argument("checkpoint", help="checkpoint folder on shared storage")
    parser.add_argument("--every", help="keep running, triggering at this interval")
    parser.add_argument("--max-files-per-trigger", type=int)
    args = parser.parse_args(argv)

    from scorebook.jobs.runner import job_session

    spark = job_session(f"scorebook-stream-{args.stream}")
    start, build, table = STREAMS[args.stream]
    try:
        query = start(spark, args.landing, args.output, args.checkpoint, build,
                      every=args.every, max_files_per_trigger=args.max_files_per_trigger, table=table)
        query.awaitTermination()
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
