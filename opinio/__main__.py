"""Run jobs over a folder of Parquet tables, or score a topic until stopped.

    python -m opinio list
    python -m opinio import comments.csv /data/tables
    python -m opinio run brand_dashboard_report /data/tables --show 20
    python -m opinio run score_logistic /data/tables --out /data/scored --master yarn
    python -m opinio train lr /data/tables /models/lr
    python -m opinio stream lr /models/lr broker:9092 --topic comments --store /data/store \\
        --rejects /data/rejects --checkpoint /data/checkpoints/lr
"""

from __future__ import annotations

import argparse
import inspect
import sys
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from opinio.jobs import export, models, service, store, streams, topic
from opinio.plans.training import load_model, save_model
from opinio.session import build_session
from opinio.sources.documents import write_documents
from opinio.sources.export import read_comment_csv
from opinio.sources.tables import table_path
from opinio.sources.topic import read_topic_stream
from opinio.streaming.feed import start_feed
from opinio.streaming.scoring import ScoringJob, start_scoring
from opinio.streaming.summary import start_topic_summary

MODULES = [export, topic, store, models, streams, service]
# Functions of the job modules that read or prepare a job's input.
INPUT_HELPERS = {"rows", "scored", "valid_records", "corpus", "training_rows", "topic_stream",
                 "scored_stream", "holdout_predictions", "table", "topic_records"}


def available_jobs() -> dict:
    """Every public (spark, data_dir) job function of the job modules, by name."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in INPUT_HELPERS:
                continue
            signature = inspect.signature(fn)
            if list(signature.parameters)[:2] == ["spark", "data_dir"] and \
                    signature.return_annotation in ("DataFrame", DataFrame):
                jobs[name] = fn
    return jobs


def start_stream(spark: SparkSession, args: argparse.Namespace) -> list:
    """Start the scoring job that the arguments of ``stream`` describe, and the live outputs they ask for."""
    model = load_model(spark, args.model)
    sink = None
    if args.documents:
        database, collection = args.collection.split(".", 1)
        sink = partial(write_documents, uri=args.documents, database=database, collection=collection)
    job = ScoringJob(args.name or args.kind, args.kind, model, args.store, args.rejects, sink)

    def records():
        return read_topic_stream(spark, args.source, fmt="kafka" if args.topic else "parquet", topic=args.topic,
                                 max_per_trigger=args.max_per_trigger)

    queries = [start_scoring(records(), job, args.checkpoint, available_now=args.once, interval=args.interval)]
    if args.summary:
        queries.append(start_topic_summary(records(), model, args.summary, f"{args.checkpoint}-summary", args.kind,
                                           available_now=args.once))
    if args.feed:
        queries.append(start_feed(records(), model, args.feed, f"{args.checkpoint}-feed", available_now=args.once, kind=args.kind))
    return queries


def parse(argv: list[str] | None) -> argparse.Namespace:
    """The command line's arguments."""
    parser = argparse.ArgumentParser(prog="python -m opinio", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    session = argparse.ArgumentParser(add_help=False)
    session.add_argument("--master", help="Spark master; default: the environment's")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")

    load = sub.add_parser("import", parents=[session], help="turn a comment CSV export into the table comment_rows")
    load.add_argument("csv")
    load.add_argument("data_dir")

    run = sub.add_parser("run", parents=[session], help="run one job")
    run.add_argument("job", choices=sorted(available_jobs()), metavar="job")
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the result here as Parquet instead of showing it")
    run.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")

    train = sub.add_parser("train", parents=[session], help="fit a text model on training_comments and save it")
    train.add_argument("kind", choices=["lr", "svm"])
    train.add_argument("data_dir")
    train.add_argument("model", help="folder of the saved model; a further model becomes its newest version")

    stream = sub.add_parser("stream", parents=[session], help="score a topic until stopped")
    stream.add_argument("kind", choices=["lr", "svm"])
    stream.add_argument("model", help="folder of a saved model")
    stream.add_argument("source", help="Kafka servers, or without --topic a folder of record files")
    stream.add_argument("--topic", help="Kafka topic")
    target = stream.add_mutually_exclusive_group(required=True)
    target.add_argument("--store", help="folder of the Parquet store")
    target.add_argument("--documents", metavar="URI", help="MongoDB to write to instead")
    stream.add_argument("--collection", default="opinio.scored_comments", help="its database.collection")
    stream.add_argument("--rejects", required=True, help="folder of the records that can't be scored")
    stream.add_argument("--checkpoint", required=True, help="this job's own checkpoint folder")
    stream.add_argument("--name", help="job name in the store; default: the kind of model")
    stream.add_argument("--interval", help='time between micro-batches, such as "30 seconds"')
    stream.add_argument("--max-per-trigger", type=int, help="records (Kafka) or files of one micro-batch")
    stream.add_argument("--summary", help="folder to keep the live counts and shares of each brand in")
    stream.add_argument("--feed", help="folder to keep the newest comments of each brand in")
    stream.add_argument("--once", action="store_true", help="stop when all present records are scored")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    """Run one command; returns the exit code."""
    args = parse(argv)
    jobs = available_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    spark = build_session(args.master) if args.master else SparkSession.builder.appName("opinio").getOrCreate()
    if args.command == "import":
        read_comment_csv(spark, args.csv).write.mode("error").parquet(table_path(args.data_dir, "comment_rows"))
    elif args.command == "train":
        save_model(models.fitted_model(spark, args.data_dir, args.kind), args.model)
    elif args.command == "stream":
        for query in start_stream(spark, args):
            streams.await_done(query)
    else:
        result = jobs[args.job](spark, args.data_dir)
        if args.out:
            result.write.mode("error").parquet(args.out)
        else:
            result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
