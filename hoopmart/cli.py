"""The jobs as commands, for a shell or any scheduler."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from hoopmart import schemas
from hoopmart.jobs import answer, embed, index, load, transform
from hoopmart.models.configured import get_chat_model, get_embedding_model
from hoopmart.plans.retrieval import DEFAULT_TOP_K
from hoopmart.plans.staging import STAGING_MODELS
from hoopmart.session import build_session, create_small_df
from hoopmart.sources import csv_files
from hoopmart.sources.feed import DEFAULT_SEASON
from hoopmart.sources.inputs import input_schema
from hoopmart.sources.warehouse import DEFAULT_NAME, Warehouse

REPORT_ROWS = 100
_RAW_TABLES = {spec.name: spec for spec in schemas.RAW_TABLES}

Options = argparse.Namespace


def load_season(warehouse: Warehouse, options: Options) -> None:
    """Replace the raw tables with one season from the landed feed."""
    _show(
        load.load_season(
            warehouse, _read_feed_responses(warehouse, options), options.season
        )
    )


def load_csv(warehouse: Warehouse, options: Options) -> None:
    """Replace a raw table with the sound CSV files of a folder or export, and list the others."""
    report = load.load_csv_folder(warehouse, _RAW_TABLES[options.table], options.folder)
    _show(report.groupBy("status").sum("rows_loaded"))
    for file in report.filter("status = 'aborted'").toLocalIterator():
        print(
            f"{file.file_path}: {file.bad_lines} bad, the first is record {file.first_bad_line}"
        )


def export_csv(warehouse: Warehouse, options: Options) -> None:
    """Export a raw table as gzip CSV files."""
    spec = _RAW_TABLES[options.table]
    print(csv_files.export_csv(warehouse.read(spec), spec, options.folder))


def backfill(warehouse: Warehouse, options: Options) -> None:
    """Merge a range of seasons from the landed feed into staging."""
    responses = _read_feed_responses(warehouse, options)
    _show(load.backfill_seasons(warehouse, responses, options.first, options.last))


def run_models(warehouse: Warehouse, options: Options) -> None:
    """Advance staging and rebuild the marts."""
    report = transform.run_models(
        warehouse, options.view, options.lookback_days, options.full_refresh
    )
    _show(report)


def nightly(warehouse: Warehouse, options: Options) -> None:
    """Load a season and run all models."""
    responses = _read_feed_responses(warehouse, options)
    _show(
        transform.nightly_refresh(
            warehouse, responses, options.season, options.lookback_days
        )
    )


def data_tests(warehouse: Warehouse, _: Options) -> None:
    """Run the not-null tests on staging, and exit with an error if any fails."""
    staged = {model: warehouse.read(model.table) for model in STAGING_MODELS}
    try:
        _show(transform.run_data_tests(staged))
    except transform.DataTestsFailed as failure:
        _show(failure.report)
        sys.exit(str(failure))


def refresh_embeddings(warehouse: Warehouse, _: Options) -> None:
    """Embed the teams and players whose summary changed."""
    print(
        embed.refresh_embeddings(
            warehouse, get_embedding_model(warehouse.spark)
        ).asDict()
    )


def reembed_store(warehouse: Warehouse, _: Options) -> None:
    """Embed every stored summary again, after a change of model."""
    store, cache = map(warehouse.table, (schemas.VECTOR_STORE, schemas.VECTOR_CACHE))
    embed.reembed_store(store, cache, get_embedding_model(warehouse.spark))


def build_index(warehouse: Warehouse, options: Options) -> None:
    """Save a search index of the vector store."""
    store = warehouse.read(schemas.VECTOR_STORE)
    index.build_index(store, options.index, options.top_k, _get_vector_size(warehouse))


def refresh_index(warehouse: Warehouse, options: Options) -> None:
    """Apply embedded records to a saved search index, without building it again."""
    reader = warehouse.spark.read.schema(input_schema(schemas.VECTOR_UPDATES))
    updates = reader.parquet(options.updates)
    outcomes = index.refresh_index(updates, options.index, _get_vector_size(warehouse))
    _show(outcomes.groupBy("outcome").count())


def ask(warehouse: Warehouse, options: Options) -> None:
    """Answer a question from the vector store."""
    spark = warehouse.spark
    question = create_small_df(
        spark, [(1, options.question)], "question_id bigint, question string"
    )
    model = get_embedding_model(spark)
    chat = get_chat_model(spark)
    found = answer.embed_and_answer(warehouse, question, model, chat, options.top_k)
    _show(found.previews.orderBy("hit_no").drop("question_id"))
    print(found.answers.first().answer)


def compact(warehouse: Warehouse, _: Options) -> None:
    """Merge the folders that nightly runs and streams have added to each table."""
    for spec in schemas.STORED_TABLES:
        warehouse.table(spec).compact()


def unused_folders(warehouse: Warehouse, _: Options) -> None:
    """List the folders that no table uses any more."""
    for folder in warehouse.unused_folders():
        print(folder)


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    spark = build_session(
        options.master, dict(pair.split("=", 1) for pair in options.conf)
    )
    options.run(Warehouse(spark, options.warehouse, options.name), options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hoopmart", description=__doc__)
    parser.add_argument("--warehouse", required=True, help="root folder of all tables")
    parser.add_argument(
        "--name", default=DEFAULT_NAME, help="start of the namespaces' names"
    )
    parser.add_argument(
        "--master", help="Spark master, if it is not configured elsewhere"
    )
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable[[Warehouse, Options], None]) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        subparser = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        subparser.set_defaults(run=run)
        return subparser

    loading, night, filling, models = map(
        command, (load_season, nightly, backfill, run_models)
    )
    for each in (loading, night, filling):
        each.add_argument(
            "feed", help="Parquet file or folder of landed feed responses"
        )
    for each in (loading, night):
        each.add_argument("--season", default=DEFAULT_SEASON)
    for each in (night, models):
        each.add_argument("--lookback-days", type=int, default=0)
    filling.add_argument("--first", required=True, help="first season, such as 2020-21")
    filling.add_argument("--last", default=DEFAULT_SEASON)
    models.add_argument(
        "--view", action="append", default=[], choices=transform.MODEL_NAMES
    )
    models.add_argument("--full-refresh", action="store_true")
    for each in map(command, (load_csv, export_csv)):
        each.add_argument("table", choices=_RAW_TABLES)
        each.add_argument("folder")
    command(data_tests)
    command(refresh_embeddings)
    command(reembed_store)
    building, refreshing, asking = map(command, (build_index, refresh_index, ask))
    for each in (building, refreshing):
        each.add_argument("index", help="folder of the index")
    refreshing.add_argument(
        "updates", help="Parquet file or folder of embedded records"
    )
    asking.add_argument("question")
    for each in (building, asking):
        each.add_argument("--top-k", type=int, default=DEFAULT_TOP_K)
    command(compact)
    command(unused_folders)
    return parser


def _read_feed_responses(warehouse: Warehouse, options: Options) -> DataFrame:
    return warehouse.spark.read.schema(input_schema(schemas.FEED_RESPONSES)).parquet(
        options.feed
    )


def _get_vector_size(warehouse: Warehouse) -> int:
    recorded = warehouse.table(schemas.VECTOR_STORE).edition().properties
    return recorded.get("size", schemas.VECTOR_SIZE)


def _show(report: DataFrame) -> None:
    report.show(REPORT_ROWS, truncate=False)
