"""Command-line interface with one subcommand per job."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tellerworks import schema
from tellerworks.errors import LedgerError
from tellerworks.jobs import (
    exports,
    flags,
    ledger,
    load,
    market,
    migrate,
    models,
    publish,
    refresh,
    risk,
    trends,
)
from tellerworks.jobs.balances import run_balance_history
from tellerworks.jobs.compaction import compact
from tellerworks.session import build_session
from tellerworks.sources.store import Store, open_ledger
from tellerworks.sources.tables import Tables
from tellerworks.sources.text_exports import FORMATS
from tellerworks.streaming import alerts, ingest
from tellerworks.streaming.runner import read_landing_stream

Arguments = argparse.Namespace
Job = Callable[[SparkSession, Arguments], DataFrame | None]
TimedRun = Callable[[SparkSession, str, str, datetime], DataFrame]

_FOLDER_ARG_HELP = {
    "input": "folder with one <table>.parquet per table",
    "ledger": "the ledger: a store or an input folder",
    "store": "the store to read and change",
    "output": "where to write",
    "inbox": "Parquet file or folder of inbox records",
    "landing": "folder in which Parquet files arrive",
}
_ALERT_STREAMS = {
    "velocity-alerts": alerts.start_velocity_alerts,
    "history-alerts": alerts.start_history_alerts,
    "account-drain": alerts.start_account_drain,
}


def _parse_naive_datetime(text: str) -> datetime:
    value = datetime.fromisoformat(text)
    if value.tzinfo:
        raise argparse.ArgumentTypeError("ledger times have no zone; leave it out")
    return value


def _resolve_as_of(args: Arguments) -> datetime:
    return args.as_of or datetime.now(UTC).replace(tzinfo=None, microsecond=0)


def _run_attach(spark: SparkSession, args: Arguments) -> None:
    ledger.attach_ledger(Store(spark, args.store), args.input)


def _run_risk(spark: SparkSession, args: Arguments) -> DataFrame:
    return risk.run_risk(
        spark, args.input, args.output, _resolve_as_of(args), args.rebuild
    )


def _run_rescore(spark: SparkSession, args: Arguments) -> DataFrame:
    return risk.run_rescore(spark, args.store, _resolve_as_of(args))


def _run_check_flags(spark: SparkSession, args: Arguments) -> DataFrame:
    store = Store(spark, args.store)
    return flags.check_flags(store, store.tables())


def _run_migrate(spark: SparkSession, args: Arguments) -> DataFrame:
    outcomes = migrate.run_migration(spark, args.input, args.output, args.rebuild)
    return (
        outcomes.groupBy("source_table", "outcome")
        .count()
        .orderBy("source_table", "outcome")
    )


def _run_trends(spark: SparkSession, args: Arguments) -> DataFrame:
    return trends.refresh_trends(Store(spark, args.store)).groupBy("action").count()


def _run_compact(spark: SparkSession, args: Arguments) -> None:
    compact(Store(spark, args.store))


def _market(spark: SparkSession, args: Arguments) -> DataFrame:
    market.run_market(
        spark,
        args.input,
        args.store,
        _resolve_as_of(args),
        args.asset_classes or schema.ASSET_CLASSES,
    )
    return market.get_recent_runs(Store(spark, args.store).tables().run_log)


def _run_merge_flags(spark: SparkSession, args: Arguments) -> DataFrame:
    store = Store(spark, args.store)
    with store.commit():
        merged = flags.merge_flags(store, store.tables(), _resolve_as_of(args))
        flags.record_verdicts(store, Tables.in_folder(spark, args.input).fraud_reviews)
    return merged.groupBy("flag_type", "action").count().orderBy("flag_type", "action")


def _run_export(spark: SparkSession, args: Arguments) -> None:
    exports.export_ledger(
        spark, open_ledger(spark, args.ledger), args.output, args.format
    )


def _run_model(spark: SparkSession, args: Arguments) -> DataFrame:
    store = Store(spark, args.store)
    tables = open_ledger(spark, args.ledger)
    if args.input:
        tables = tables.replacing(
            schema.FRAUD_REVIEWS, Tables.in_folder(spark, args.input).fraud_reviews
        )
    run = models.score if args.reuse else models.train
    with store.commit():
        scores = run(store, args.name, tables, _resolve_as_of(args))
        return store.replace(f"{args.name}_scores", scores)


def _run_sql(spark: SparkSession, args: Arguments) -> DataFrame:
    analysis = risk.open_analysis(spark, args.ledger, _resolve_as_of(args))
    store = Store(spark, args.ledger)
    for table in schema.LEDGER_TABLES:
        analysis.ledger[table].createOrReplaceTempView(table.name)
    for name in store.names():
        store.read(name).createOrReplaceTempView(name)
    analysis.register_views()
    return spark.sql(args.statement)


def _run_stream(spark: SparkSession, args: Arguments) -> None:
    store = Store(spark, args.store)

    def read_stream(table: schema.Table) -> DataFrame:
        return read_landing_stream(spark, args.landing, table, args.files_per_batch)

    if args.name in _ALERT_STREAMS:
        query = _ALERT_STREAMS[args.name](
            read_stream(schema.TRANSACTIONS), store.tables().accounts, store, args.every
        )
    elif args.name == "load":
        query = ingest.start_ledger_load(
            read_stream(schema.INBOX), store, lambda: _resolve_as_of(args), args.every
        )
    elif not args.input:
        raise LedgerError(
            f"The {args.name} stream needs --input, the folder with the market tables."
        )
    elif args.name == "market":
        query = ingest.start_market_ingest(
            read_stream(schema.TRADES),
            args.input,
            store,
            lambda: _resolve_as_of(args),
            args.every,
        )
    else:
        instruments = Tables.in_folder(spark, args.input).instruments
        query = ingest.start_latest_prices(
            read_stream(schema.MARKET_RESPONSES), instruments, store, args.every
        )
    query.awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tellerworks", description="Retail-banking analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, help_text: str, folders: str, job: Job
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        for folder in folders.split():
            subparser.add_argument(
                f"--{folder}", required=True, help=_FOLDER_ARG_HELP[folder]
            )
        subparser.add_argument(
            "--as-of",
            type=_parse_naive_datetime,
            help="the run's moment (default: now, in UTC)",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="rows of the result to print",
        )
        subparser.set_defaults(job=job)
        return subparser

    def add_as_of_command(
        name: str, help_text: str, source: str, target: str, run: TimedRun
    ) -> None:
        def run_job(spark: SparkSession, args: Arguments) -> DataFrame:
            return run(
                spark,
                getattr(args, source),
                getattr(args, target),
                _resolve_as_of(args),
            )

        add_command(name, help_text, f"{source} {target}", run_job)

    for writer_parser in (
        add_command(
            "risk",
            "store a ledger, flag fraud, score customers and decide loans",
            "input output",
            _run_risk,
        ),
        add_command("migrate", "migrate a legacy export", "input output", _run_migrate),
    ):
        writer_parser.add_argument(
            "--rebuild",
            action="store_true",
            help="give up the rows added to the stored ledger",
        )

    add_as_of_command(
        "load", "load an inbox into the ledger", "inbox", "store", load.run_load
    )
    add_as_of_command(
        "reports",
        "publish the analyst reports",
        "ledger",
        "output",
        publish.run_reports,
    )
    add_as_of_command(
        "dashboard",
        "publish the dashboard datasets",
        "ledger",
        "output",
        publish.run_dashboard,
    )
    add_as_of_command(
        "balances",
        "store twelve months of balance history",
        "ledger",
        "output",
        run_balance_history,
    )
    add_as_of_command(
        "refresh",
        "run the load, market, risk and dashboard stages",
        "input",
        "output",
        refresh.run_refresh,
    )

    add_command(
        "attach",
        "start a store from an input folder, without copying",
        "input store",
        _run_attach,
    )
    add_command(
        "rescore",
        "decide loans again on a stored ledger as it now stands",
        "store",
        _run_rescore,
    )
    add_command(
        "check-flags",
        "list the stored flags that break a rule of their table",
        "store",
        _run_check_flags,
    )
    add_command("trends", "update the stored monthly trends", "store", _run_trends)
    add_command(
        "compact", "merge the small folders that appends leave", "store", _run_compact
    )
    add_command(
        "merge-flags",
        "record reviews and rerun the fraud rules, keeping verdicts",
        "input store",
        _run_merge_flags,
    )

    modes = add_command(
        "market", "post trades and add market notes", "input store", _market
    ).add_mutually_exclusive_group()
    modes.add_argument(
        "--stocks-only",
        dest="asset_classes",
        action="store_const",
        const=[schema.STOCK],
    )
    modes.add_argument(
        "--crypto-only",
        dest="asset_classes",
        action="store_const",
        const=[schema.CRYPTO],
    )

    export_parser = add_command(
        "export", "write the ledger as text", "ledger output", _run_export
    )
    export_parser.add_argument("--format", choices=FORMATS, default="csv")

    model_parser = add_command(
        "model",
        "fit and keep a model, and store its scores",
        "ledger store",
        _run_model,
    )
    model_parser.add_argument("name", choices=models.TASKS)
    model_parser.add_argument(
        "--input", help="the folder with fraud_reviews, if the ledger is a store"
    )
    model_parser.add_argument(
        "--reuse",
        action="store_true",
        help="score with the kept model instead of fitting",
    )

    add_command("sql", "query the tables and views", "ledger", _run_sql).add_argument(
        "statement"
    )

    stream_parser = add_command(
        "stream", "run a streaming job", "landing store", _run_stream
    )
    stream_parser.add_argument(
        "name", choices=["load", "market", "prices", *_ALERT_STREAMS]
    )
    stream_parser.add_argument(
        "--input", help="for market and prices: " + _FOLDER_ARG_HELP["input"]
    )
    stream_parser.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute' (default: until caught up)",
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, print the first rows of its result, and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tellerworks").setLevel(logging.INFO)
    try:
        result = args.job(build_session(), args)
    except LedgerError as error:
        print(f"tellerworks: {error}", file=sys.stderr)
        return 1
    if result is not None and args.show:
        result.show(args.show, truncate=False)
    return 0
