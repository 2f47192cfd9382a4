"""Shared test helpers for building test data, running reference SQL and comparing results."""

import math
import os
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.schemas import (
    CUSTOMER_FIELDS,
    LINES_SCHEMA,
    LOAD_TIME,
    ORDER_FIELDS,
    bronze_schema,
)
from tillhouse.statements import load_statement

INPUT_TABLES = (
    "landed_orders",
    "landed_customers",
    "order_feed",
    "customer_feed",
    "order_file_lines",
    "customer_file_lines",
)

# Force large-scale query plans on small data by disabling automatic broadcast joins and partition coalescing.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


def data_dir(scale: str) -> str:
    if not (root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(root) / scale)


def create_session_with_conf(
    spark: SparkSession, conf: Mapping[str, str]
) -> SparkSession:
    """Create a session with config overrides that shares the SparkContext and catalog of ``spark``."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def run_concurrently(
    request: pytest.FixtureRequest, func: Callable
) -> Iterator[dict[pytest.Item, Future]]:
    """Submit ``func`` with the parameters of each selected test that uses the calling fixture, and yield the futures.

    A query on small data leaves most cores idle, so several run concurrently.
    """
    tests = [item for item in request.session.items if item.module is request.module]
    cases = [test for test in tests if request.fixturename in test.fixturenames]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {case: pool.submit(func, **case.callspec.params) for case in cases}
        pool.shutdown(cancel_futures=True)


def get_physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()


def get_shuffle_partition_counts(rows: DataFrame) -> list[int]:
    """Return the partition count of each hash-partitioned shuffle in the plan, last shuffle first."""
    return [
        int(count)
        for count in re.findall(
            r"Exchange hashpartitioning\(.*, (\d+)\), [A-Z]", get_physical_plan(rows)
        )
    ]


@contextmanager
def watching_writes(inspect: Callable[[DataFrame], None]) -> Iterator[None]:
    """Patch ``DataFrameWriter`` to call ``inspect`` on each DataFrame before it is written."""

    def wrap_write(write_method: Callable) -> Callable:
        def inspect_and_write(writer: DataFrameWriter, *args, **kwargs):
            inspect(writer._df)
            return write_method(writer, *args, **kwargs)

        return inspect_and_write

    with pytest.MonkeyPatch.context() as patch:
        for name in (
            "save",
            "saveAsTable",
            "insertInto",
            "parquet",
            "orc",
            "csv",
            "text",
        ):
            patch.setattr(
                DataFrameWriter, name, wrap_write(getattr(DataFrameWriter, name))
            )
        yield


def shuffled_rows(rows: DataFrame) -> int:
    """Execute ``rows`` and return the total shuffle records written. Requires adaptive execution to be disabled."""

    def sum_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(index))
            for index in range(children.size())
        )

    rows.collect()
    return sum_shuffle_records(rows._jdf.queryExecution().executedPlan())


def load_time(hours: float = 0) -> datetime:
    return datetime(2024, 3, 1, tzinfo=UTC) + timedelta(hours=hours)


def order(order_id: str | None, hours: float = 0, **changes: str | None) -> dict:
    """Build a valid bronze order loaded ``hours`` after 2024-03-01 00:00 UTC, with optional field overrides."""
    values = (
        "2024-02-29",
        "C1",
        "P1",
        "Kettle",
        "Toys",
        "2",
        "10.00",
        "0",
        "20.00",
        "Card",
        "Online",
        "Delivered",
    )
    return {
        **dict(zip(ORDER_FIELDS, (order_id, *values), strict=True)),
        LOAD_TIME: load_time(hours),
        **changes,
    }


def customer(customer_id: str | None, hours: float = 0, **changes: str | None) -> dict:
    """Build a valid bronze customer loaded ``hours`` after 2024-03-01 00:00 UTC, with optional field overrides."""
    # The person and contact details are synthetic test data.
    person = ("Ana Bell", "ana@shop.example", None, "Female", "1990-05-17")
    values = (*person, "Tarn", "West", "2020-01-01", "10", "Active")
    return {
        **dict(zip(CUSTOMER_FIELDS, (customer_id, *values), strict=True)),
        LOAD_TIME: load_time(hours),
        **changes,
    }


def orders(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, rows, bronze_schema(ORDER_FIELDS))


def customers(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, rows, bronze_schema(CUSTOMER_FIELDS))


def make_file_lines_df(
    spark: SparkSession, files: Mapping[int, Iterable[str]]
) -> DataFrame:
    rows = [
        (file_id, line_no, text)
        for file_id, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    return make_df(spark, rows, LINES_SCHEMA)


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from literal rows, using Arrow so that reading it starts no Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def evaluate_rule(
    spark: SparkSession, rule: Callable[[Column], Column], texts: Iterable[str | None]
) -> dict:
    """Apply a column rule to each string and return a mapping from input to result."""
    return dict(
        collect_sorted_rows(
            make_df(spark, [(text,) for text in texts], "text string").select(
                "text", rule(col("text"))
            )
        )
    )


def max_partition_fraction(rows: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition."""
    sizes = Counter(collect_sorted_rows(rows.select(spark_partition_id()))).values()
    return max(sizes) / sum(sizes)


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of each data file under ``directory``."""
    return {path: path.stat().st_mtime_ns for path in directory.rglob("part-*")}


def collect_sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, optionally selecting only ``columns``."""
    arrow_table = _as_arrow(table.select(list(columns)) if columns else table)
    return sorted(
        zip(*[column.to_pylist() for column in arrow_table.columns], strict=True),
        key=_sort_key,
    )


def run_sql(sql: str, input_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``input_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{input_dir}/{table}.parquet')"
            )
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(name: str, input_dir: str) -> pa.Table:
    """Run the named reference SQL statement against the input tables in ``input_dir``."""
    return run_sql(load_statement(name), input_dir)


def assert_data_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point rounding error."""
    actual = _as_arrow(actual)
    expected = _as_arrow(expected)
    assert _normalised_schema(actual) == _normalised_schema(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"


def _as_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _normalised_schema(table: pa.Table) -> list[tuple[str, str]]:
    def normalise_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list<{normalise_type(data_type.value_type)}>"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalise_type(field.type)) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        (
            (False, 0)
            if value is None
            else (True, 0 if isinstance(value, float) else value)
        )
        for value in row
    ]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return got == wanted
