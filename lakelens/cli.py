"""Command-line interface with one subcommand per job, for use by a scheduler."""

import argparse
import importlib
import json
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakelens.catalog import discover_queries
from lakelens.documents.assembly import with_item_headers
from lakelens.documents.embedding import Encoder
from lakelens.functions.times import Period
from lakelens.plans import (
    conversations,
    customer,
    daily,
    tracker_bronze,
    tracker_gold,
    tracker_silver,
    vector_sync,
)
from lakelens.plans.answers import answer_question, describe_items
from lakelens.plans.views import create_views
from lakelens.search.hybrid import DEFAULT_WEIGHTS, Weights
from lakelens.session import build_session
from lakelens.sources.landing import LandingZone
from lakelens.sources.raw import RECORD_SCHEMAS, read_table, stream_table
from lakelens.streaming.conversations import BudgetAlerts, MessageStore
from lakelens.streaming.replies import ChunkLog, ReplyHealth, ReplyStore, ToolCallStore
from lakelens.streaming.tracker import CardStatusCounts, start_landing_to_silver
from lakelens.tracker import questions

Args = argparse.Namespace


def _import_encoder(spec: str) -> Encoder:
    module, _, name = spec.partition(":")
    try:
        return getattr(importlib.import_module(module), name)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(
            f"cannot load {spec} as module:name: {error}"
        ) from error


# Maps each streaming job name to its class and raw source table.
STREAMS = {
    "reply-chunks": (ChunkLog, "reply_lines"),
    "replies": (ReplyStore, "reply_lines"),
    "tool-calls": (ToolCallStore, "reply_lines"),
    "reply-health": (ReplyHealth, "reply_lines"),
    "budget-alerts": (BudgetAlerts, "chat_log"),
    "messages": (MessageStore, "chat_log"),
    "card-counts": (CardStatusCounts, "raw_project_items"),
}
OPTIONS = {
    "--lake": dict(
        required=True,
        help="folder that holds the landing, bronze, silver and gold layers",
    ),
    "--dataset": dict(required=True, help="name of the dataset within each layer"),
    "--run-date": dict(
        required=True, type=date.fromisoformat, help="the day that the run stands for"
    ),
    "--first-day": dict(
        type=date.fromisoformat,
        help="first day of collection to process (default: all)",
    ),
    "--last-day": dict(
        type=date.fromisoformat, help="last day of collection to process (default: all)"
    ),
    "--exports": dict(required=True, help="folder of the spreadsheet exports"),
    "--data": dict(required=True, help="folder of raw tables"),
    "--encoder": dict(
        required=True, type=_import_encoder, help="an Encoder, as module:name"
    ),
    "--model-name": dict(
        help="name to store with the vectors (default: the encoder's)"
    ),
    "--batch-size": dict(
        type=int, help="texts per call of the encoder (default: the encoder's)"
    ),
    "--last-stage": dict(
        choices=daily.STAGES, default=daily.STAGES[-1], help="stage after which to stop"
    ),
    "--out": dict(
        help="new Parquet folder for the result (default: show its first rows)"
    ),
    "--repo": dict(help="look only in this repository"),
    "--doc-types": dict(nargs="+", help="search only these types of document"),
    "--top-k": dict(type=int, help="documents per search"),
    "--dense-weight": dict(
        type=float, default=DEFAULT_WEIGHTS.dense, help="weight of meaning"
    ),
    "--sparse-weight": dict(
        type=float, default=DEFAULT_WEIGHTS.sparse, help="weight of shared words"
    ),
    "--scaled": dict(
        action="store_true",
        help="scale both scores first, so that word counts cannot dominate",
    ),
    "--every": dict(
        help='keep running at this interval, such as "1 minute" (default: catch up and end)'
    ),
    "--as-of": dict(
        type=date.fromisoformat,
        default=date.max,
        help="day of the snapshots (default: the latest)",
    ),
    "--start-date": dict(help="first day of the period, as YYYY-MM-DD"),
    "--end-date": dict(help="the period ends at 00:00 UTC of this day"),
    "--status": dict(help="list only items with this board status"),
    "--customer": dict(help="list only items whose customer's name contains this"),
    "--limit": dict(type=int, help="most items to list"),
    "--group-by": dict(help="customer, type or assignee; for summaries also status"),
    "tool": dict(choices=questions.TOOLS, help="the kind of question"),
    "number": dict(type=int, help="the number of an issue or pull request"),
    "job": dict(choices=STREAMS, help="the table to keep up to date"),
    "statement": dict(help="a Spark SQL statement; SHOW VIEWS lists the tables"),
    "name": dict(help="a name that list-queries shows"),
    "texts": dict(nargs="+", help="one search per text"),
}
DATASET_OPTIONS = ("--lake", "--dataset")
DATE_RANGE_OPTIONS = ("--first-day", "--last-day")
MODEL_OPTIONS = ("--encoder", "--model-name", "--batch-size")
QUESTION_OPTIONS = (
    "tool",
    "--start-date",
    "--end-date",
    "--status",
    "--customer",
    "--limit",
    "--group-by",
    "--out",
)
SEARCH_OPTIONS = (
    "texts",
    "--repo",
    "--doc-types",
    "--top-k",
    "--dense-weight",
    "--sparse-weight",
    "--scaled",
    "--out",
)


def _get_lake_locations(args: Args) -> daily.Locations:
    return daily.Locations.under(args.lake)


def _days(args: Args) -> Period:
    return Period(args.first_day, args.last_day)


def _configure_encoder(args: Args) -> Encoder:
    encoder = args.encoder
    return replace(
        encoder,
        name=args.model_name or encoder.name,
        batch_size=args.batch_size or encoder.batch_size,
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(50, truncate=60)


def load_sheets(spark: SparkSession, args: Args) -> dict:
    """Load the spreadsheet exports into bronze."""
    return customer.sheets_to_bronze(
        spark,
        args.exports,
        _get_lake_locations(args).bronze,
        args.dataset,
        args.run_date,
    )


def clean_customers(spark: SparkSession, args: Args) -> dict:
    """Clean the bronze sheets and write them to silver."""
    lake = _get_lake_locations(args)
    return customer.bronze_to_silver(
        spark, lake.bronze, lake.silver, args.dataset, args.run_date
    )


def refresh_usage(spark: SparkSession, args: Args) -> dict:
    """Merge the usage extracts loaded within a date range into silver."""
    lake = _get_lake_locations(args)
    extracts = customer.CustomerBronze(
        spark, lake.bronze, args.dataset
    ).usage.read_days(_days(args))
    silver = customer.CustomerSilver(spark, lake.silver, args.dataset)
    return {"usage": silver.refresh_usage(extracts, args.run_date)}


def snapshot_customers(spark: SparkSession, args: Args) -> dict:
    """Write the gold customer snapshots for the run date."""
    lake = _get_lake_locations(args)
    return customer.silver_to_gold(
        spark, lake.silver, lake.gold, args.dataset, args.run_date
    )


def land_tracker(spark: SparkSession, args: Args) -> dict:
    """Write extracted tracker records to the landing zone as JSON Lines."""
    extracts = {
        entity: read_table(spark, args.data, f"raw_{entity}")
        for entity in RECORD_SCHEMAS
    }
    return tracker_bronze.land_records(
        spark, extracts, _get_lake_locations(args).landing, _days(args)
    )


def load_tracker(spark: SparkSession, args: Args) -> dict:
    """Append tracker records from the landing zone to bronze."""
    lake = _get_lake_locations(args)
    return tracker_bronze.landing_to_bronze(
        spark, lake.landing, lake.bronze, args.dataset, _days(args)
    )


def merge_tracker(spark: SparkSession, args: Args) -> dict:
    """Validate bronze tracker records and upsert them into silver."""
    lake = _get_lake_locations(args)
    return tracker_silver.bronze_to_silver(
        spark, lake.bronze, lake.silver, args.dataset, _days(args)
    )


def stream_tracker(spark: SparkSession, args: Args) -> None:
    """Stream landing files added since the last run directly into silver."""
    lake = _get_lake_locations(args)
    silver = tracker_silver.TrackerSilver(spark, lake.silver, args.dataset)
    for streaming_query in start_landing_to_silver(
        LandingZone(spark, lake.landing), silver
    ):
        streaming_query.awaitTermination()


def build_documents(spark: SparkSession, args: Args) -> dict:
    """Refresh gold documents, chunks, details, timelines and serving items."""
    lake = _get_lake_locations(args)
    return tracker_gold.silver_to_gold(spark, lake.silver, lake.gold, args.dataset)


def sync_vectors(spark: SparkSession, args: Args) -> dict:
    """Embed new and changed chunks, and drop the vectors of deleted ones."""
    return vector_sync.sync_vectors(
        spark,
        _get_lake_locations(args).gold,
        args.dataset,
        _configure_encoder(args),
        args.run_date,
    )


def run_daily(spark: SparkSession, args: Args) -> dict:
    """Run the tracker pipeline from the landing zone through vector sync."""
    period = _days(args)
    encoder = _configure_encoder(args)
    return daily.run_daily(
        spark,
        _get_lake_locations(args),
        args.dataset,
        period,
        args.run_date,
        encoder,
        args.last_stage,
    )


def build_indexes(spark: SparkSession, args: Args) -> None:
    """Index the vector collection, so searches only need to scan vectors synced after indexing."""
    vector_sync.VectorStore(
        spark, _get_lake_locations(args).gold, args.dataset
    ).build_indexes(args.encoder.dim)


def search(spark: SparkSession, args: Args) -> dict:
    """Run a hybrid semantic and keyword search over the synced chunks."""
    requests = [
        (n, text, args.repo, args.doc_types, args.top_k)
        for n, text in enumerate(args.texts, 1)
    ]
    schema = "request_id bigint, query_text string, repo string, doc_types array<string>, top_k int"
    gold = _get_lake_locations(args).gold
    weights = Weights(args.dense_weight, args.sparse_weight, args.scaled)
    tables = tracker_gold.TrackerGold(spark, gold, args.dataset)
    store = vector_sync.VectorStore(spark, gold, args.dataset)
    result = store.search(
        spark.createDataFrame(requests, schema),
        tables.chunks.read(),
        _configure_encoder(args),
        weights,
    )
    hits = with_item_headers(
        result.hits, tables.documents.read(), tables.details.read()
    )
    _write_or_show(hits.orderBy("request_id", "rank"), args.out)
    return {"rejected": dict(result.rejected.collect())}


def ask(spark: SparkSession, args: Args) -> None:
    """List, summarise or report durations for the stored serving items, with optional filters."""
    tool_args = {
        name: getattr(args, name)
        for name in (*questions.DATES, *questions.TOOLS[args.tool])
    }
    answer = answer_question(
        spark, _get_lake_locations(args).gold, args.dataset, args.tool, **tool_args
    )
    _write_or_show(answer.drop("tool", "args").orderBy("rank"), args.out)


def describe(spark: SparkSession, args: Args) -> None:
    """Show an issue or pull request from gold, with its recent comments and its timeline."""
    requests = spark.createDataFrame(
        [(args.number, args.repo)], "issue_number bigint, asked_repo string"
    )
    details, activity = describe_items(
        spark, _get_lake_locations(args).gold, args.dataset, requests
    )
    _write_or_show(details, args.out and f"{args.out}/details")
    _write_or_show(
        activity.orderBy("entry_type", "entry_no"), args.out and f"{args.out}/activity"
    )


def apply_chat_log(spark: SparkSession, args: Args) -> dict:
    """Write a snapshot of current chat messages for the run date."""
    log = read_table(spark, args.data, "chat_log")
    return {
        "messages": conversations.apply_log(
            log, _get_lake_locations(args).silver, args.dataset, args.run_date
        )
    }


def stream(spark: SparkSession, args: Args) -> None:
    """Incrementally update a table from new files in its raw source table."""
    job_type, source = STREAMS[args.job]
    job = job_type(spark, f"{args.lake}/streams/{args.dataset}/{args.job}")
    job.start(stream_table(spark, args.data, source), args.every).awaitTermination()


def sql(spark: SparkSession, args: Args) -> None:
    """Run SQL on the stored silver and gold tables."""
    create_views(spark, _get_lake_locations(args), args.dataset, args.as_of)
    _write_or_show(spark.sql(args.statement), args.out)


def query(spark: SparkSession, args: Args) -> None:
    """Run a built-in query on a directory of raw tables."""
    _write_or_show(discover_queries()[args.name](spark, args.data), args.out)


COMMANDS = {
    load_sheets: (*DATASET_OPTIONS, "--exports", "--run-date"),
    clean_customers: (*DATASET_OPTIONS, "--run-date"),
    refresh_usage: (*DATASET_OPTIONS, *DATE_RANGE_OPTIONS, "--run-date"),
    snapshot_customers: (*DATASET_OPTIONS, "--run-date"),
    land_tracker: ("--lake", "--data", *DATE_RANGE_OPTIONS),
    load_tracker: (*DATASET_OPTIONS, *DATE_RANGE_OPTIONS),
    merge_tracker: (*DATASET_OPTIONS, *DATE_RANGE_OPTIONS),
    stream_tracker: DATASET_OPTIONS,
    build_documents: DATASET_OPTIONS,
    sync_vectors: (*DATASET_OPTIONS, *MODEL_OPTIONS, "--run-date"),
    run_daily: (
        *DATASET_OPTIONS,
        *DATE_RANGE_OPTIONS,
        *MODEL_OPTIONS,
        "--run-date",
        "--last-stage",
    ),
    build_indexes: (*DATASET_OPTIONS, "--encoder"),
    search: (*DATASET_OPTIONS, *MODEL_OPTIONS, *SEARCH_OPTIONS),
    ask: (*DATASET_OPTIONS, *QUESTION_OPTIONS),
    describe: ("number", *DATASET_OPTIONS, "--repo", "--out"),
    apply_chat_log: (*DATASET_OPTIONS, "--data", "--run-date"),
    stream: ("job", *DATASET_OPTIONS, "--data", "--every"),
    sql: ("statement", *DATASET_OPTIONS, "--as-of", "--out"),
    query: ("name", "--data", "--out"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print any row counts it returns as JSON."""
    parser = argparse.ArgumentParser(prog="lakelens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser(
        "list-queries", help="Name and describe the ready-made queries."
    ).set_defaults(run=None)
    for func, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            func.__name__.replace("_", "-"), help=func.__doc__, description=func.__doc__
        )
        subparser.set_defaults(run=func)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    args = parser.parse_args(argv)

    if args.run is None:
        for name, query_fn in discover_queries().items():
            print(f"{name}: {query_fn.__doc__}")
    elif args.run is query and args.name not in discover_queries():
        parser.error(f"there is no query {args.name}; see list-queries")
    else:
        logging.basicConfig(format="%(asctime)s %(message)s")
        logging.getLogger("lakelens").setLevel(logging.INFO)
        counts = args.run(SparkSession.getActiveSession() or build_session(), args)
        if counts is not None:
            print(json.dumps(counts))
