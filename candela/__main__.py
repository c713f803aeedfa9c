"""Run a candela job from the command line.

    python -m candela JOB TABLES_DIR [--output PATH] [--show N]

``JOB`` is the name of a job in ``candela.plans`` (for example
``indicator_table`` or ``compact_all_days``); ``TABLES_DIR`` is the folder of
landed Parquet tables it reads. The result is written as Parquet to
``--output`` or, by default, its first rows are shown.

Three further commands work on topics, on Kafka ``--servers`` or in folders:
``publish-history FILES...`` and ``publish-commands START END`` send bars and
compaction commands, and ``consume ROOT`` takes both through to the index.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import SparkSession

from candela.plans import daily_history, feeds, history, raw_zone, serving, streams, topics
from candela.sources.arrays import read_array_files

MODULES = [daily_history, raw_zone, serving, streams, feeds, history, topics]


def jobs() -> dict:
    """Every public ``f(spark, tables_dir)`` job of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def topic_commands(sub, topic_options: argparse.ArgumentParser) -> None:
    """Add the commands that work on topics and folders instead of landed tables."""

    def command(name: str, text: str, run) -> argparse.ArgumentParser:
        parser = sub.add_parser(name, parents=[topic_options], help=text, description=text)
        parser.set_defaults(run=run)
        return parser

    def history(spark, args):
        topics.publish_history(read_array_files(spark, args.files), args.topics)

    def commands(spark, args):
        ranges = spark.createDataFrame([(1, args.start, args.end)], "range_id long, start_date date, end_date date")
        topics.publish_commands(ranges, args.topics)

    def consume(spark, args):
        topics.consume(spark, args.topics, args.root.rstrip("/"), args.continuous)

    command("publish-history", "Send the bars of daily-history files to the bar topic.", history).add_argument(
        "files", nargs="+", help="JSON array files or globs"
    )
    days = command("publish-commands", "Send one merge command per day to the command topic.", commands)
    days.add_argument("start", type=dt.date.fromisoformat, help="first day, yyyy-MM-dd")
    days.add_argument("end", type=dt.date.fromisoformat, help="last day, included")
    both = command("consume", "Run both consumers, from the topics to the serving index.", consume)
    both.add_argument("root", help="folder of zones, index and checkpoints")
    both.add_argument("--continuous", action="store_true", help="go on until stopped")


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m candela", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="job", required=True, metavar="JOB")

    table_options = argparse.ArgumentParser(add_help=False)
    table_options.add_argument("tables_dir")
    table_options.add_argument("--output", help="write the result as Parquet here (must not exist)")
    table_options.add_argument("--show", type=int, default=20, help="rows to show when no output is given")
    for name, job in sorted(available.items()):
        sub.add_parser(name, parents=[table_options], help=(inspect.getdoc(job) or name).split("\n")[0])

    topic_options = argparse.ArgumentParser(add_help=False)
    topic_options.add_argument("--bars", default="stock-data", help="bar topic, or the folder of its message log")
    topic_options.add_argument("--commands", default="merge-commands", help="command topic, or the folder of its log")
    topic_options.add_argument("--servers", help="Kafka servers; without them topics are folders")
    topic_commands(sub, topic_options)

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"candela {args.job}").getOrCreate()
    if args.job not in available:
        args.topics = topics.Topics(args.bars, args.commands, args.servers)
        args.run(spark, args)
        return
    result = available[args.job](spark, args.tables_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
