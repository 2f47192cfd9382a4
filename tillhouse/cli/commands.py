"""CLI subcommand handlers. Each handler's docstring is used as its help text."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalog import PACKAGES, all_queries, get_package_queries
from tillhouse.cli.analyses import ANALYSES, AnalysisInputs
from tillhouse.incremental.files import FileLoader
from tillhouse.incremental.gold import merge_sales
from tillhouse.incremental.silver import MergedSilver
from tillhouse.plans import refresh as full_refresh
from tillhouse.plans.export import export_by_month
from tillhouse.plans.star import publish_star_schema
from tillhouse.quality import reconciliation
from tillhouse.quality.files import audit_files
from tillhouse.quality.profile import schema_report
from tillhouse.rules import RuleSet
from tillhouse.schemas import CUSTOMER_FIELDS, ORDER_FIELDS
from tillhouse.sources.csv_files import (
    list_part_files,
    read_csv_inferred,
    stream_csv,
    with_path,
)
from tillhouse.sources.dataset import read_bronze
from tillhouse.sources.file_lines import read_lines
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import ingest, tables
from tillhouse.streaming.job import StreamJob, read_bronze_stream

STREAMS = (
    "order-files",
    "first-sightings",
    "enriched-orders",
    "late-orders",
    "silver-orders",
    "daily-revenue",
    "quality-windows",
    "dim-customer",
)


def list_queries() -> None:
    """List the ready-made queries."""
    for package in PACKAGES:
        print(package)
        for name, query_fn in get_package_queries(package).items():
            print(f"  {name:32}{query_fn.__doc__}")


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a dataset folder."""
    _write_or_show(all_queries()[args.name](spark, args.data), args)


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the bronze, silver and gold tables from CSV files."""
    for input_dir in (args.orders, args.customers):
        if list_part_files(spark, input_dir).isEmpty():
            raise FileNotFoundError(
                f"there are no files in {input_dir}; a refresh would empty the tables"
            )
    full_refresh.refresh(
        _create_warehouse(spark, args),
        args.orders,
        args.customers,
        args.rules,
        stop_after=args.stop_after,
        resume=args.resume,
    )


def status(spark: SparkSession, args: Namespace) -> None:
    """Show which tables the latest refresh has finished."""
    _write_or_show(full_refresh.refresh_status(_create_warehouse(spark, args)), args)


def reconcile(spark: SparkSession, args: Namespace) -> None:
    """Check that rows and revenue balance from bronze to gold."""
    warehouse = _create_warehouse(spark, args)
    _write_or_show(
        reconciliation.reconcile(
            warehouse, warehouse.read("bronze_orders"), args.rules.orders
        ),
        args,
    )


def star(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the star schema from the stored silver tables."""
    publish_star_schema(_create_warehouse(spark, args))


def export(spark: SparkSession, args: Namespace) -> None:
    """Export the stored sales fact as CSV files by month, and show the manifest."""
    _write_or_show(
        export_by_month(
            _create_warehouse(spark, args).read("gold_fact_sales"), args.to
        ),
        args,
    )


def report(spark: SparkSession, args: Namespace) -> None:
    """Run a business report, quality check or model on the stored tables."""
    _write_or_show(
        ANALYSES[args.name](
            AnalysisInputs(
                _create_warehouse(spark, args), args.rules, args.as_of, args.merged
            )
        ),
        args,
    )


def inspect(spark: SparkSession, args: Namespace) -> None:
    """Show the columns, inferred types and row count of unknown CSV files."""
    _write_or_show(
        schema_report(read_csv_inferred(spark, args.files, args.separator)), args
    )


def audit(spark: SparkSession, args: Namespace) -> None:
    """Check delivered CSV files for header drift, emptiness and copies."""
    audit_df = audit_files(
        read_lines(spark, args.files), getattr(RuleSet(), args.source).fields
    )
    _write_or_show(with_path(audit_df, list_part_files(spark, args.files)), args)


def append(spark: SparkSession, args: Namespace) -> None:
    """Append the CSV files that are new to bronze, and show the load log."""
    loader = FileLoader(_create_warehouse(spark, args), getattr(RuleSet(), args.source))
    loader.load_new_files(args.files)
    _write_or_show(loader.log(), args)


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of bronze rows into the merged silver tables and their sales fact."""
    warehouse = _create_warehouse(spark, args)
    merge_sales(
        MergedSilver(warehouse, args.rules.orders),
        MergedSilver(warehouse, args.rules.customers),
        read_bronze(spark, args.orders, ORDER_FIELDS),
        read_bronze(spark, args.customers, CUSTOMER_FIELDS),
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the files that arrive in a folder: CSV for order-files, else bronze Parquet."""
    job = _create_stream_job(args.name, _create_warehouse(spark, args), args.rules)
    job.start(
        _read_source_feed(spark, args.name, args.inbox), every=args.every
    ).awaitTermination()


def _read_source_feed(
    spark: SparkSession, stream_name: str, input_dir: str
) -> DataFrame:
    if stream_name == "order-files":
        return stream_csv(spark, input_dir, ORDER_FIELDS)
    fields = CUSTOMER_FIELDS if stream_name == "dim-customer" else ORDER_FIELDS
    if not list_part_files(spark, input_dir).isEmpty():
        # Fail fast if the existing files do not match the expected schema.
        read_bronze(spark, input_dir, fields)
    return read_bronze_stream(spark, input_dir, fields)


def _create_stream_job(
    stream_name: str, warehouse: Warehouse, rules: RuleSet
) -> StreamJob:
    match stream_name:
        case "order-files":
            return ingest.OrderFilesToBronze(warehouse)
        case "first-sightings":
            return ingest.FirstSightings(warehouse)
        case "enriched-orders":
            return ingest.OrderEnricher(
                warehouse, warehouse.read("silver_customers"), rules.orders
            )
        case "late-orders":
            return ingest.LateOrderRouter(warehouse, rules.orders)
        case "silver-orders":
            return tables.LiveSilver(warehouse, rules.orders)
        case "daily-revenue":
            return tables.LiveGold.daily_revenue(warehouse, rules.orders)
        case "quality-windows":
            return tables.QualityWindows(warehouse, rules.orders)
        case "dim-customer":
            return tables.LiveGold.customer_dimension(warehouse, rules.customers)
    raise ValueError(f"unknown stream {stream_name!r}")


def _create_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.namespace, args.format, args.catalog)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=100)
