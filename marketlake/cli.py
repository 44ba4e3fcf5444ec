"""Run marketlake's jobs and queries. Paths may be on any storage that Spark can access."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from marketlake import catalog, schemas
from marketlake.plans import (
    candles,
    company_dimension,
    daily,
    database_sync,
    file_runs,
    ingest,
    master_data,
    news_repair,
    provision,
)
from marketlake.schemas import (
    BAR_FEED,
    COMPANY_FEED,
    DAILY_FEEDS,
    MASTER_FEEDS,
    NEWS_FEED,
)
from marketlake.session import build_session
from marketlake.sources.database import Database
from marketlake.sources.dataset import Dataset
from marketlake.sources.lake import Lake
from marketlake.sources.landing import read_landing
from marketlake.sources.payloads import ARRAY_PAYLOADS, STAGED_COMPANIES
from marketlake.sources.warehouse import Warehouse
from marketlake.streaming import bars_with_news, bursts, loads, quotes, sentiment

STREAMS = {
    "candle_load": (loads.start_candle_load, [BAR_FEED]),
    "news_load": (loads.start_news_load, [NEWS_FEED]),
    "daily_activity": (quotes.start_daily_activity, [BAR_FEED]),
    "latest_quotes": (quotes.start_latest_quotes, [BAR_FEED]),
    "topic_sentiment": (sentiment.start_topic_sentiment, [NEWS_FEED]),
    "news_bursts": (bursts.start_news_bursts, [NEWS_FEED]),
    "bars_with_news": (bars_with_news.start_bars_with_news, [BAR_FEED, NEWS_FEED]),
}

# Command parameters map to CLI arguments: options if they have a default, otherwise positional.
ARGUMENTS = {
    "root": {"help": "the warehouse's root"},
    "landing": {"help": "the root of the landing folders"},
    "feeds": {"help": "a folder that holds the feeds as Parquet"},
    "folder": {
        "help": "a folder of extracts; reports and analyses also take a warehouse's root"
    },
    "history": {"help": "a folder of extracts whose stored tables to import"},
    "with_news": {"action": "store_true", "help": "import its stored news too"},
    "lake": {
        "help": "a typed lake; a warehouse's own is the folder `lake` under its root"
    },
    "source": {"help": "a Parquet lake under the providers' column names"},
    "run_date": {
        "type": date.fromisoformat,
        "help": "today by default; repeat it to finish a run",
    },
    "first_day": {"type": date.fromisoformat, "help": "the first batch date to load"},
    "last_day": {"type": date.fromisoformat, "help": "the last batch date to load"},
    "feed": {"choices": [*ARRAY_PAYLOADS, STAGED_COMPANIES.feed]},
    "stream_name": {"choices": list(STREAMS)},
    "query_name": {"choices": list(catalog.QUERIES), "metavar": "query_name"},
    "every": {
        "help": "keep running and look for files this often, such as '5 minutes'"
    },
    "max_files": {
        "type": int,
        "help": "the most files of a feed to take in one micro-batch",
    },
    "compact": {
        "action": "store_true",
        "help": "then fold all changes into the table's body",
    },
    "output": {"help": "write the whole result to this new Parquet folder"},
    "rows": {"type": int, "help": "how many rows to print"},
    "sql_file": {
        "help": "a file with a Spark SQL query to run in place of the usual one"
    },
    "url": {"help": "a JDBC URL"},
    "options_file": {
        "type": Path,
        "help": "a local JSON file of JDBC options, such as the login",
    },
}


def init(
    spark: SparkSession, root: str, history: str | None = None, with_news: bool = False
) -> None:
    """Create the tables that don't exist yet."""
    extracts = Dataset(spark, history) if history else None
    history_tables = provision.FULL_HISTORY if with_news else provision.DEFAULT_HISTORY
    provision.create_tables(Warehouse(spark, root), extracts, history_tables)


def reset(spark: SparkSession, root: str) -> None:
    """Reset all tables to empty."""
    provision.reset_tables(Warehouse(spark, root))


def drop_retired(spark: SparkSession, root: str) -> None:
    """Rewrite tables to purge superseded rows, so reads no longer need to filter them out."""
    for spec in schemas.WAREHOUSE_TABLES:
        Warehouse(spark, root).table(spec).drop_retired()


def show_tables(spark: SparkSession, root: str, rows: int = 5) -> None:
    """Print the row count and first rows of every dimension and fact table."""
    warehouse = Warehouse(spark, root)
    provision.row_counts(warehouse, schemas.WAREHOUSE_TABLES).show(truncate=False)
    for spec in schemas.WAREHOUSE_TABLES:
        print(spec.name)
        provision.preview(warehouse, spec, rows).show(rows)


def load_master_files(
    spark: SparkSession, root: str, landing: str, run_date: date | None = None
) -> None:
    """Run the monthly load on the latest market and company files in the landing zone."""
    file_runs.run_master_files(
        Warehouse(spark, root), landing, run_date or date.today()
    )


def load_bar_files(spark: SparkSession, root: str, landing: str) -> None:
    """Run the daily load on the latest bar files in the landing zone."""
    file_runs.run_bar_files(Warehouse(spark, root), landing)


def load_news_files(
    spark: SparkSession, root: str, landing: str, first_day: date | None = None
) -> None:
    """Run the daily load on the news pages in the landing zone."""
    file_runs.run_news_files(Warehouse(spark, root), landing, since=first_day)


def ingest_files(spark: SparkSession, root: str, landing: str, feed: str) -> None:
    """Parse a feed's landing files into the lake without loading the warehouse tables."""
    lake = Warehouse(spark, root).lake
    if feed == STAGED_COMPANIES.feed:
        ingest.convert_staged_companies(lake, landing)
    else:
        ingest.ingest_files(
            lake, read_landing(spark, landing, feed), ARRAY_PAYLOADS[feed]
        )


def import_lake(spark: SparkSession, source: str, lake: str) -> None:
    """Import existing bar and news Parquet files into a typed lake."""
    ingest.import_provider_lake(Lake(spark, lake), source)


def load_lake(
    spark: SparkSession,
    root: str,
    lake: str,
    first_day: date = date.min,
    last_day: date = date.max,
) -> None:
    """Load a date range of bars and news from a lake, e.g. to backfill missed days."""
    file_runs.load_lake(Warehouse(spark, root), Lake(spark, lake), first_day, last_day)


def extract_companies(
    spark: SparkSession,
    root: str,
    run_date: date | None = None,
    url: str | None = None,
    options_file: Path | None = None,
    sql_file: str | None = None,
) -> None:
    """Extract a day's new listings from the master tables or a database into the lake."""
    master_db = _open_database(spark, url, options_file) if url else None
    company_dimension.extract_delta(
        Warehouse(spark, root),
        run_date or date.today(),
        sql_file=sql_file,
        master=master_db,
    )


def load_company_delta(
    spark: SparkSession, root: str, run_date: date | None = None
) -> None:
    """Append a day's extracted listings (the latest by default) to the company dimension."""
    company_dimension.append_delta(Warehouse(spark, root), run_date)


def repair_news(spark: SparkSession, root: str) -> None:
    """Merge duplicate stored articles and remove duplicate and orphaned news facts."""
    news_repair.repair_news(Warehouse(spark, root))


def load_master_feeds(
    spark: SparkSession, root: str, feeds: str, run_date: date | None = None
) -> None:
    """Run the monthly load on the market and company feeds."""
    inputs = map(Dataset(spark, feeds).read, MASTER_FEEDS)
    master_data.refresh_master_data(
        Warehouse(spark, root), *inputs, run_date or date.today()
    )


def load_daily_feeds(
    spark: SparkSession,
    root: str,
    feeds: str,
    first_day: date = date.min,
    last_day: date = date.max,
) -> None:
    """Load a date range of the bar and news feeds and print a load summary."""
    warehouse = Warehouse(spark, root)
    inputs = map(Dataset(spark, feeds).read, DAILY_FEEDS)
    batch_dates = daily.run_daily_loads(warehouse, *inputs, first_day, last_day)
    daily.summarize_loads(warehouse, batch_dates).orderBy("batch_date").show(
        len(batch_dates)
    )


def replay(
    spark: SparkSession, root: str, feeds: str, run_date: date | None = None
) -> None:
    """Backfill all tables from the four feeds, loading each fact as of its own date."""
    inputs = map(Dataset(spark, feeds).read, MASTER_FEEDS + DAILY_FEEDS)
    daily.replay_history(Warehouse(spark, root), *inputs, run_date or date.today())


def merge_companies(
    spark: SparkSession, root: str, feeds: str, run_date: date | None = None
) -> None:
    """Merge changed names, categories and locations into the listings and the dimension."""
    warehouse = Warehouse(spark, root)
    run_date = run_date or date.today()
    master_data.merge_company_updates(
        warehouse, Dataset(spark, feeds).read(COMPANY_FEED), run_date
    )
    company_dimension.extract_delta(warehouse, run_date)
    company_dimension.append_delta(warehouse, run_date)


def merge_bars(
    spark: SparkSession, root: str, feeds: str, compact: bool = False
) -> None:
    """Upsert new, late and corrected bars into the daily candles table, keyed by ticker and day."""
    warehouse = Warehouse(spark, root)
    candles.merge_corrections(warehouse, Dataset(spark, feeds).read(BAR_FEED))
    if compact:
        warehouse.upsert_table(candles.DAILY_CANDLES).compact()


def stream(
    spark: SparkSession,
    stream_name: str,
    root: str,
    feeds: str,
    every: str | None = None,
    max_files: int | None = None,
) -> None:
    """Process the feed files that have arrived since the stream last ran."""
    start_query, input_feeds = STREAMS[stream_name]
    streams = [Dataset(spark, feeds).stream(feed, max_files) for feed in input_feeds]
    start_query(Warehouse(spark, root), *streams, every=every).awaitTermination()


def export_database(
    spark: SparkSession, root: str, url: str, options_file: Path | None = None
) -> None:
    """Export the master tables to a relational database, inserting only missing rows."""
    database_sync.export_master_tables(
        Warehouse(spark, root), _open_database(spark, url, options_file)
    )


def sync_database(
    spark: SparkSession, landing: str, url: str, options_file: Path | None = None
) -> None:
    """Insert new listings from the latest staged company files into a database."""
    database_sync.sync_staged_companies(
        _open_database(spark, url, options_file), landing
    )


def query(
    spark: SparkSession,
    query_name: str,
    folder: str,
    output: str | None = None,
    rows: int = 20,
) -> None:
    """Run a query and print its first rows, or write the full result as Parquet."""
    result = catalog.QUERIES[query_name](spark, folder)
    if output:
        result.write.parquet(output)
    else:
        result.show(rows, truncate=False)


def list_queries() -> None:
    """Print the name and purpose of every query."""
    for group in catalog.MODULES:
        print(group)
        for name, function in catalog.get_queries_in_group(group).items():
            print(f"  {name:<30}{inspect.getdoc(function).splitlines()[0]}")


COMMANDS = (
    init,
    reset,
    drop_retired,
    show_tables,
    load_master_files,
    load_bar_files,
    load_news_files,
    ingest_files,
    import_lake,
    load_lake,
    extract_companies,
    load_company_delta,
    repair_news,
    load_master_feeds,
    load_daily_feeds,
    replay,
    merge_companies,
    merge_bars,
    stream,
    export_database,
    sync_database,
    query,
    list_queries,
)


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(_build_parser().parse_args(argv))
    command = args.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("marketlake").setLevel(logging.INFO)
    if "spark" in inspect.signature(command).parameters:
        args["spark"] = SparkSession.getActiveSession() or build_session()
    command(**args)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("marketlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for name, parameter in inspect.signature(command).parameters.items():
            if parameter.default is not parameter.empty:
                option = f"--{name.replace('_', '-')}"
                subparser.add_argument(
                    option, default=parameter.default, **ARGUMENTS[name]
                )
            elif name != "spark":
                subparser.add_argument(name, **ARGUMENTS[name])
    return parser


def _open_database(
    spark: SparkSession, url: str, options_file: Path | None
) -> Database:
    return Database(
        spark, url, json.loads(options_file.read_text()) if options_file else None
    )
