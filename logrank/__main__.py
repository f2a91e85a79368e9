"""Command line: ``python -m logrank <command>``.

* ``run NAME FOLDER [--out PATH]``: run a job of :mod:`logrank.plans` on a
  data set folder and show its first rows, or write them all as Parquet.
* ``file-job FOLDER``: the file job, printing the hourly top-5 report of a
  data set folder, or of raw text logs with ``--text``.
* ``live --servers HOSTS --out PATH --checkpoint PATH``: the live job on a
  topic, until stopped.
"""

from __future__ import annotations

import argparse
import sys

from logrank.plans import files, streams, topic, traffic, usage
from logrank.session import build_session
from logrank.sources import kafka
from logrank.sources.tables import read_table

MODULES = (files, topic, traffic, usage, streams)


def job_named(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"no job named {name!r}")


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="python -m logrank")
    parser.add_argument("--master", help="Spark master, for local runs (e.g. local[8])")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run one job on a data set folder")
    run.add_argument("name")
    run.add_argument("folder")
    run.add_argument("--out", help="write the result as Parquet here instead of showing it")
    run.add_argument("--servers", help="brokers that a publishing job sends its records to")
    file_job = sub.add_parser("file-job", help="print the hourly top-5 reports")
    file_job.add_argument("folder")
    file_job.add_argument("--text", action="store_true",
                          help="the folder holds raw text log files, not tables")
    file_job.add_argument("--tz", default="UTC")
    live = sub.add_parser("live", help="run the live job on a topic until stopped")
    live.add_argument("--servers", required=True)
    live.add_argument("--topic", default=topic.LOG_TOPIC)
    live.add_argument("--out", required=True)
    live.add_argument("--checkpoint", required=True)
    live.add_argument("--search-url")
    live.add_argument("--starting-offsets", default="latest",
                      help="where a first run starts: latest, earliest or JSON")
    live.add_argument("--stored-positions", metavar="FOLDER",
                      help="start a first run where the consumer group stopped, as the "
                           "group_offsets table of this folder says")
    live.add_argument("--group", default=topic.CONSUMER_GROUP)
    live.add_argument("--partitions", type=int, help="partitions of the topic, for stored positions")
    live.add_argument("--max-offsets-per-trigger", type=int)
    args = parser.parse_args(argv)
    if args.command == "live" and args.stored_positions and not args.partitions:
        parser.error("--stored-positions needs --partitions")
    return args


def main(argv: list[str] | None = None) -> None:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = build_session(args.master)
    if args.command == "run":
        options = {"servers": args.servers} if args.servers else {}
        result = job_named(args.name)(spark, args.folder, **options)
        if args.out:
            result.write.parquet(args.out)
        else:
            result.show(20, truncate=False)
    elif args.command == "file-job":
        if args.text:
            from logrank.operators import parsing, ranking, windows
            from logrank.operators.reports import reports_from_ranked
            from logrank.sources.console import print_reports
            from logrank.sources.logs import read_log_text

            lines = parsing.with_acceptance(read_log_text(spark, args.folder))
            counts = windows.tumbling_counts(lines, files.FILE_SIZE, accepted=parsing.ACCEPTED)
            ranked = ranking.top_n(counts, files.FILE_TOP)
            print_reports(reports_from_ranked(ranked, args.tz, trailer=True))
        else:
            files.file_hourly_top_urls(spark, args.folder, console=True, tz=args.tz)
    elif args.command == "live":
        start = args.starting_offsets
        if args.stored_positions:
            stored = read_table(spark, args.stored_positions, "group_offsets")
            start = kafka.starting_offsets_json(
                kafka.stored_positions(stored, args.group, args.topic, args.partitions), args.topic)
        query = streams.run_live_job(
            spark, args.servers, args.out, args.checkpoint, args.search_url, args.topic,
            start, max_offsets_per_trigger=args.max_offsets_per_trigger,
        )
        query.awaitTermination()


if __name__ == "__main__":
    main()
