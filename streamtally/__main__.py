"""Command line: list the bounded jobs, run one, or start a streaming job.

    python -m streamtally list
    python -m streamtally run socket_word_counts /data/feed /out/socket_word_counts [--format parquet]
    python -m streamtally stream socket_word_counts /data/incoming /out/counts /chk/counts [--once]

For ``run`` the input folder holds one Parquet table per input (see
``streamtally.sources.tables``) and the output path must not exist yet. For ``stream`` the
input folder receives Parquet files in the layout of the job's table (text files for
``landed_word_counts``, the output of ``socket_word_counts`` for ``running_totals_stream``); progress is
kept in the checkpoint folder. The output holds what each micro-batch added; ``streamtally.streaming.jobs`` has
the functions that merge it (``stored_sums``, ``stored_totals``, ``stored_dropped_totals``, ``stored_lines``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from .plans import classifier, clustering, documents, landed_files, message_log, socket_feed
from .streaming import replay

MODULES = [socket_feed, message_log, landed_files, classifier, clustering, documents, replay]


def jobs() -> dict:
    """Every public ``job(spark, folder, ...)`` function of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"] and not name.startswith("write_") and name not in {
                "fitted_trace", "fitted_weight", "fitted_centres", "copy_text_files", "replayed",
            }:
                found[name] = fn
    return dict(sorted(found.items()))


STREAMS = {
    "socket_word_counts": "socket_lines",
    "sliding_word_counts": "socket_lines",
    "event_time_word_counts": "socket_lines",
    "socket_line_archive": "socket_lines",
    "sliding_word_rows_table": "socket_lines",
    "sql_word_counts": "socket_lines",
    "blocklist_counts": "socket_lines",
    "running_totals_stream": None,
    "clicks": "topic_records",
    "chat_message_counts": "topic_records",
    "chat_word_counts": "topic_records",
    "decoded_messages": "topic_records",
    "landed_word_counts": None,
}


def start_stream(spark, name: str, source: str, out: str, checkpoint: str, trigger: dict, max_files: int | None,
                 blocklist: str | None = None, statement: str | None = None):
    """Start streaming job ``name`` reading ``source``; returns its queries."""
    from .sources.streams import table_stream
    from .streaming import jobs as sj

    if name == "landed_word_counts":
        return [sj.landed_word_counts(spark, source, out, checkpoint, max_files_per_trigger=max_files, trigger=trigger)]
    if name == "running_totals_stream":
        return [sj.running_totals_stream(spark, source, out, checkpoint, trigger=trigger)]
    stream = table_stream(spark, source, STREAMS[name], max_files_per_trigger=max_files)
    if name == "clicks":
        return list(sj.click_streams(stream, out, checkpoint, trigger=trigger))
    if name == "blocklist_counts":
        return [sj.blocklist_counts(stream, spark.read.parquet(blocklist), out, checkpoint, trigger=trigger)]
    if name == "sql_word_counts" and statement:
        return [sj.sql_word_counts(stream, out, checkpoint, statement, trigger=trigger)]
    return [getattr(sj, name)(stream, out, checkpoint, trigger=trigger)]


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="streamtally", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job")
    run.add_argument("folder", help="folder holding the input tables")
    run.add_argument("out", help="output path (must not exist)")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    stream = sub.add_parser("stream", help="start a streaming job")
    stream.add_argument("job", choices=sorted(STREAMS))
    stream.add_argument("source", help="folder receiving the input files")
    stream.add_argument("out")
    stream.add_argument("checkpoint")
    stream.add_argument("--once", action="store_true", help="process what is there, then stop")
    stream.add_argument("--seconds", type=int, default=5, help="trigger interval")
    stream.add_argument("--max-files", type=int, default=None, help="files per micro-batch")
    stream.add_argument("--statement", help="SQL over records(word), for sql_word_counts")
    stream.add_argument("--blocklist", help="Parquet table with the column word, for blocklist_counts")
    args = parser.parse_args(argv)
    if args.command == "stream" and args.job == "blocklist_counts" and not args.blocklist:
        parser.error("blocklist_counts needs --blocklist")

    if args.command == "stream":
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.appName(f"streamtally-{args.job}").getOrCreate()
        trigger = {"availableNow": True} if args.once else {"processingTime": f"{args.seconds} seconds"}
        for query in start_stream(spark, args.job, args.source, args.out, args.checkpoint, trigger, args.max_files, args.blocklist, args.statement):
            query.awaitTermination()
        return 0

    available = jobs()
    if args.command == "list":
        for name, fn in available.items():
            print(f"{name:34s} {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return 0
    if args.job not in available:
        print(f"unknown job {args.job!r}; see `python -m streamtally list`", file=sys.stderr)
        return 2
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"streamtally-{args.job}").getOrCreate()
    result = available[args.job](spark, args.folder)
    result.write.mode("errorifexists").format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
