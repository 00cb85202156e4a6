"""Command line: run the whole job, keep its warehouse and index current, or query it."""

from __future__ import annotations

import argparse
import logging
import math
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ledgerline import tables
from ledgerline.jobs import catalog, loading, merging
from ledgerline.jobs.aliases import approve_aliases
from ledgerline.jobs.change_feed import read_changes_since
from ledgerline.jobs.companies import read_company_list, with_approved_aliases
from ledgerline.jobs.company_refresh import refresh_companies
from ledgerline.jobs.promotion import promote_columns
from ledgerline.jobs.refresh import refresh
from ledgerline.jobs.run import (
    RunResult,
    open_warehouse,
    publish,
    publish_if_stale,
    run,
)
from ledgerline.jobs.search_index import SearchIndex
from ledgerline.jobs.sweep import sweep
from ledgerline.plans.arr_series import rank_top_companies
from ledgerline.plans.model import CleanArticles, MasterData
from ledgerline.runtime import build_session
from ledgerline.sources.config_files import ConfigFolder
from ledgerline.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: ``sys.argv[1:]``) and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    args.command(build_session(), args)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    config = ConfigFolder(spark, args.config)
    result = run(
        args.articles,
        args.companies,
        args.output,
        company_metadata=config.company_metadata(),
        aliases=config.aliases(),
        category_map=config.category_map(),
        settings=config.settings(),
        batch_id=args.batch_id,
        skip_warehouse=args.skip_warehouse,
    )
    _print_report(result)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse, master = _load_warehouse_and_master_data(spark, args)
    result = refresh(warehouse, args.articles, master, args.output, args.batch_id)
    change_counts = dict(result.changes.groupBy("batch_id").count().collect())
    for batch_id in result.applied:
        print(
            f"{batch_id}: the latest ARR of {change_counts.get(batch_id, 0):,} companies moved"
        )
    for batch_id in result.refused:
        print(f"{batch_id}: refused, see {tables.ARTICLE_FILE_LOG.name}")


def _sweep(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse, master = _load_warehouse_and_master_data(spark, args)
    result = sweep(
        warehouse, args.articles, master, args.batch_id, trust_stamps=args.trust_stamps
    )
    for action, count in sorted(result.files.groupBy("file_action").count().collect()):
        print(f"{action}: {count:,} files")
    publish_if_stale(warehouse, args.output, master.settings)


def _companies(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse, master = _load_warehouse_and_master_data(spark, args)
    inbox, batch_id = args.companies, args.batch_id
    changes_df = refresh_companies(warehouse, inbox, master, args.output, batch_id)
    counts_df = changes_df.groupBy("fact_change", "export_change").count()
    for fact_change, export_change, count in sorted(counts_df.collect()):
        print(f"fact {fact_change}, export {export_change}: {count:,} observations")


def _promote(spark: SparkSession, args: argparse.Namespace) -> None:
    column_types = dict(spec.partition(":")[::2] for spec in args.columns)
    added_columns = promote_columns(_open_existing_warehouse(spark, args), column_types)
    print(f"added: {', '.join(added_columns) or 'nothing'}")


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    catalog.publish_to_catalog(_open_existing_warehouse(spark, args), args.namespace)
    print("\n".join(f"{args.namespace}.{name}" for name in catalog.PUBLISHED_NAMES))


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    catalog.publish_to_catalog(_open_existing_warehouse(spark, args), args.namespace)
    catalog.run_query(spark, args.namespace, args.text).show(args.rows, truncate=False)


def _approve(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse, master = _load_warehouse_and_master_data(spark, args)
    approved_df = spark.read.csv(args.aliases, header=True, escape='"', multiLine=True)
    changes_df = approve_aliases(warehouse, approved_df, master)
    print(f"rematched: {changes_df.count():,} records")
    _print_report(publish(warehouse, args.output, master.settings))


def _index(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse, master = _load_warehouse_and_master_data(spark, args)
    articles = CleanArticles(warehouse.read(tables.BRONZE_ARTICLES), master)
    export_dir = SearchIndex(spark, args.output).build(articles, args.skip_embeddings)
    print(f"CSV files: {export_dir}")


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse, master = _load_warehouse_and_master_data(spark, args)
    loading.reprocess(warehouse, master, args.first_batch, args.last_batch)
    _print_report(publish(warehouse, args.output, master.settings))


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    config = ConfigFolder(spark, args.config)
    warehouse = _open_existing_warehouse(spark, args)
    rules = config.aliases(), config.category_map(), config.settings()
    if loading.rebuild(warehouse, *rules, args.budget):
        _print_report(publish(warehouse, args.output, config.settings()))
    else:
        print("paused; run the command again to continue")


def _changes(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = _open_existing_warehouse(spark, args)
    to_version = warehouse.version
    for table in tables.STAR_TABLES:
        changes_df = read_changes_since(warehouse, table, args.since, to_version)
        if args.write_to:
            changes_df.write.parquet(f"{args.write_to}/{table.name}")
            changes_df = spark.read.parquet(f"{args.write_to}/{table.name}")
        for change_kind, count in sorted(
            changes_df.groupBy("change_kind").count().collect()
        ):
            print(f"{table.name}: {count:,} {change_kind}")
    print(f"up to version {to_version}")


def _top(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = _open_existing_warehouse(spark, args)
    merging.define_views(warehouse)
    top_companies_df = rank_top_companies(
        warehouse.view(merging.LATEST_VIEW), args.count
    )
    for rank, company_key, observed_date, arr_usd, _ in top_companies_df.collect():
        print(f"{rank:>3} {company_key} {observed_date} {arr_usd:>20,.0f}")


def _open_existing_warehouse(
    spark: SparkSession, args: argparse.Namespace
) -> Warehouse:
    warehouse = open_warehouse(spark, args.output)
    if not warehouse.has(tables.FACT):
        raise SystemExit(f"there is no warehouse in {args.output}")
    return warehouse


def _load_warehouse_and_master_data(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[Warehouse, MasterData]:
    config = ConfigFolder(spark, args.config)
    warehouse = _open_existing_warehouse(spark, args)
    master = MasterData(
        read_company_list(warehouse),
        config.aliases(),
        config.category_map(),
        config.settings(),
    )
    return warehouse, with_approved_aliases(warehouse, master)


def _print_report(result: RunResult) -> None:
    for name, count in result.row_counts.items():
        print(f"{name}: {count:,} rows")
    print(f"CSV files: {result.export_folder}")


def _build_parser() -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", required=True, help="folder of the warehouse and the CSV exports"
    )
    config_parser = argparse.ArgumentParser(add_help=False, parents=[output_parser])
    config_parser.add_argument(
        "--config", required=True, help="folder of settings, aliases and taxonomy"
    )

    parser = argparse.ArgumentParser(prog="ledgerline", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser(
        "run", parents=[config_parser], help="land, clean, merge and export deliveries"
    )
    run_parser.add_argument(
        "--articles", required=True, help="inbox of article CSV files"
    )
    run_parser.add_argument(
        "--companies", required=True, help="inbox of company JSON files"
    )
    run_parser.add_argument(
        "--batch-id",
        help="take each inbox as this one batch; by default, plain files get the time of the run",
    )
    run_parser.add_argument(
        "--skip-warehouse", action="store_true", help="keep only the CSV files"
    )
    run_parser.set_defaults(command=_run)

    refresh_parser = subparsers.add_parser(
        "refresh",
        parents=[config_parser],
        help="apply new article batches and report what moved",
    )
    refresh_parser.add_argument(
        "--articles", required=True, help="inbox of article CSV files"
    )
    refresh_parser.add_argument(
        "--batch-id", help="take the whole inbox as this one batch"
    )
    refresh_parser.set_defaults(command=_refresh)

    sweep_parser = subparsers.add_parser(
        "sweep",
        parents=[config_parser],
        help="load the new and corrected files of a folder tree",
    )
    sweep_parser.add_argument(
        "--articles", required=True, help="folder tree of article CSV files"
    )
    sweep_parser.add_argument(
        "--batch-id", help="the label of what arrives; by default, the time"
    )
    sweep_parser.add_argument(
        "--trust-stamps",
        action="store_true",
        help="open only the files whose size or modification time has changed",
    )
    sweep_parser.set_defaults(command=_sweep)

    companies_parser = subparsers.add_parser(
        "companies",
        parents=[config_parser],
        help="apply company files to the stored articles",
    )
    companies_parser.add_argument(
        "--companies", required=True, help="inbox of company JSON files"
    )
    companies_parser.add_argument(
        "--batch-id", help="take the whole inbox as this one batch"
    )
    companies_parser.set_defaults(command=_companies)

    promote_parser = subparsers.add_parser(
        "promote",
        parents=[output_parser],
        help="add delivered columns to silver and the articles",
    )
    promote_parser.add_argument(
        "columns", nargs="+", help="NAME:text, NAME:flag or NAME:integer"
    )
    promote_parser.set_defaults(command=_promote)

    namespace_parser = argparse.ArgumentParser(add_help=False, parents=[output_parser])
    namespace_parser.add_argument(
        "--namespace", default="arr", help="where the catalog lists the tables"
    )
    subparsers.add_parser(
        "publish",
        parents=[namespace_parser],
        help="name the tables and views in Spark's catalog",
    ).set_defaults(command=_publish)
    sql_parser = subparsers.add_parser(
        "sql", parents=[namespace_parser], help="answer SQL over the published names"
    )
    sql_parser.add_argument("text")
    sql_parser.add_argument(
        "--rows", type=int, default=100, help="the most rows to show"
    )
    sql_parser.set_defaults(command=_sql)

    approve_parser = subparsers.add_parser(
        "approve",
        parents=[config_parser],
        help="apply approved aliases to the stored tables",
    )
    approve_parser.add_argument(
        "aliases", help="CSV file with the columns alias_name and company_name"
    )
    approve_parser.set_defaults(command=_approve)

    index_parser = subparsers.add_parser(
        "index",
        parents=[config_parser],
        help="encode the articles and find related ones",
    )
    index_parser.add_argument(
        "--skip-embeddings", action="store_true", help="only renew the exports"
    )
    index_parser.set_defaults(command=_index)

    backfill_parser = subparsers.add_parser(
        "backfill", parents=[config_parser], help="reprocess a range of batches"
    )
    backfill_parser.add_argument("first_batch")
    backfill_parser.add_argument("last_batch")
    backfill_parser.set_defaults(command=_backfill)

    rebuild_parser = subparsers.add_parser(
        "rebuild", parents=[config_parser], help="replace gold by replaying bronze"
    )
    rebuild_parser.add_argument(
        "--budget",
        type=int,
        default=math.inf,
        help="pause after about this many records",
    )
    rebuild_parser.set_defaults(command=_rebuild)

    changes_parser = subparsers.add_parser(
        "changes",
        parents=[output_parser],
        help="count or write the rows that changed since a version",
    )
    changes_parser.add_argument(
        "--since", type=int, default=0, help="the version that was printed last time"
    )
    changes_parser.add_argument(
        "--write-to", help="new folder for the changed rows, as Parquet"
    )
    changes_parser.set_defaults(command=_changes)

    top_parser = subparsers.add_parser(
        "top", parents=[output_parser], help="list the companies with the highest ARR"
    )
    top_parser.add_argument("--count", type=int, default=10)
    top_parser.set_defaults(command=_top)
    return parser
