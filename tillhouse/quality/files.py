"""CSV file validation, and parsers that handle schema drift and multiline records.

All functions take files as numbered lines, as returned by :func:`tillhouse.sources.file_lines.read_lines`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    lit,
    nullif,
    posexplode,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from tillhouse.functions.csv_text import (
    ends_inside_quotes,
    field_value,
    has_sound_quotes,
    parse_header,
    is_blank,
    split_fields,
    starts_inside_quotes,
)
from tillhouse.functions.text import is_missing
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ordered import running_total
from tillhouse.quality.profile import narrowest_type
from tillhouse.scratch import materialize
from tillhouse.sources.file_lines import fingerprint_files, header_lines


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return data lines that a permissive reader would silently pad, truncate or split, with their ``problem``."""
    line = col("line_text")
    field_count = col("field_count")
    expected_count = col("header_fields")
    problem = (
        when(field_count.isNull(), "bad_quote")
        .when(field_count < expected_count, "too_few_fields")
        .otherwise("too_many_fields")
    )
    return (
        _data_lines(lines, _parse_headers(lines))
        .withColumn(
            "field_count", when(has_sound_quotes(line), size(split_fields(line)))
        )
        .filter(~field_count.eqNullSafe(expected_count))
        .select(
            "file_id",
            "line_no",
            problem.alias("problem"),
            field_count,
            expected_count,
            line,
        )
    )


def parse_rows_by_header(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse each data line into columns using its own file's header, keeping the file id and line number."""
    return _map_fields_to_columns(
        _data_lines(lines, _parse_headers(lines, fields)), fields
    )


def recover_multiline_records(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Reassemble records split across any number of lines by quoted newlines, and parse them by header.

    A record spans from a line that ends inside quotes to the next line that leaves them closed. All of its lines must
    be present, and its field count must match the header's. ``line_no`` refers to the record's first line.
    """
    headers = materialize(_parse_headers(lines, fields))
    spans = materialize(_record_spans(lines, headers))
    # Drop false matches: a record's last line can look like the first line of another record.
    spans = spans.join(
        spans.selectExpr("file_id", "last_line AS first_line"),
        ["file_id", "first_line"],
        "anti",
    )
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))
    records = (
        spans.withColumn("line_no", explode(sequence("first_line", "last_line")))
        .join(lines, ["file_id", "line_no"])
        .groupBy("file_id", "first_line", "last_line", "places")
        .agg(sorted_lines.alias("parts"))
        .filter("size(parts) = last_line - first_line + 1")
        .withColumns(
            {
                "line_no": col("first_line"),
                "line_text": array_join("parts.line_text", "\n"),
            }
        )
    )
    return _map_fields_to_columns(records, fields)


def infer_schemas_by_header(lines: DataFrame) -> DataFrame:
    """Infer each column's position, raw name and narrowest type per distinct ``header``, with its ``file_count``.

    Types are inferred from all ``row_count`` lines that have valid quoting and match the header's field count, so
    that a footer or a file with different columns cannot widen every column to string.
    """
    line = col("line_text")
    headers = materialize(header_lines(lines))
    values = (
        _data_lines(lines, headers)
        .filter(has_sound_quotes(line))
        .withColumn("fields", split_fields(line))
        .filter(size("fields") == size(split("header", ",")))
        .select(
            xxhash64("header").alias("layout"),
            posexplode("fields").alias("index", "field"),
        )
    )
    column_types = values.groupBy("layout", "index").agg(
        narrowest_type(field_value(col("field"))).alias("data_type"),
        count("*").alias("row_count"),
    )
    column_names = posexplode(split(replace("header", lit('"')), ",")).alias(
        "index", "column_name"
    )
    return (
        headers.groupBy("header")
        .agg(count("*").alias("file_count"))
        .select("*", xxhash64("header").alias("layout"), column_names)
        .join(column_types, ["layout", "index"], "left")
        .fillna({"data_type": "string", "row_count": 0})
        .select(
            "header",
            "file_count",
            (col("index") + 1).alias("position"),
            "column_name",
            "data_type",
            "row_count",
        )
    )


def audit_files(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Report each file's header differences from ``fields``, its data line count, and any file it duplicates."""
    expected_columns = lit(list(fields))
    actual_columns = col("names")
    header_state = (
        when(col("header").isNull(), "none")
        .when(actual_columns == expected_columns, "match")
        .when(sort_array(actual_columns) == sort_array(expected_columns), "reordered")
        .otherwise("different")
    )
    original_file_id = F.min("file_id").over(Window.partitionBy("fingerprint"))
    return (
        fingerprint_files(lines)
        .join(header_lines(lines, is_skipped=is_missing), "file_id", "left")
        .withColumn(
            "names",
            coalesce(parse_header(col("header")), array().cast("array<string>")),
        )
        .select(
            "file_id",
            header_state.alias("header_state"),
            array_except(expected_columns, actual_columns).alias("missing_columns"),
            F.filter(
                actual_columns, lambda name: ~array_contains(expected_columns, name)
            ).alias("extra_columns"),
            "data_lines",
            nullif(original_file_id, col("file_id")).alias("copy_of"),
        )
    )


def _record_spans(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Find the ``first_line`` and ``last_line`` of each multiline record without aggregating any text.

    Only lines containing a quote are considered. Each is parsed as the continuation of an open quote, to get the
    number of fields it adds and whether it ends outside quotes. Running totals of both determine where a record ends
    and how many fields it has.
    """
    line = col("line_text")
    order_by = [col("line_no")]
    continuation_line = concat(lit('"'), line)
    quoted_lines = lines.filter(line.contains('"')).select(
        "file_id",
        "line_no",
        when(ends_inside_quotes(line), size(split_fields(line))).alias(
            "opening_fields"
        ),
        starts_inside_quotes(line).alias("closes"),
        (~ends_inside_quotes(continuation_line)).cast("int").alias("stops"),
        (size(split_fields(continuation_line)) - 1).alias("adds"),
    )
    for name in ("stops", "adds"):
        with_totals = running_total(quoted_lines, ["file_id"], order_by, col(name))
        quoted_lines = with_totals.withColumn(
            f"{name}_so_far", col("before") + col(name)
        ).drop("place", "before", "total")
    quoted_lines = materialize(
        quoted_lines.filter("closes OR opening_fields IS NOT NULL")
    )

    record_starts = (
        skew_join(
            quoted_lines.dropna(subset="opening_fields"), headers, ["file_id"], "inner"
        )
        .filter("line_no > header_no")
        .withColumn("adds_so_far", expr("adds_so_far + header_fields - opening_fields"))
    )
    record_ends = quoted_lines.filter("closes").selectExpr(
        "file_id",
        "stops_so_far - 1 AS stops_so_far",
        "adds_so_far",
        "line_no AS last_line",
    )
    return (
        record_starts.join(record_ends, ["file_id", "stops_so_far", "adds_so_far"])
        .groupBy("file_id", "last_line", "places")
        .agg(F.min("line_no").alias("first_line"))
    )


def _parse_headers(lines: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Return each file header's line number, its field count, and the positions of ``fields`` in it (``places``)."""
    column_names = parse_header(col("header"))
    positions = array(
        *[
            nullif(array_position(column_names, name), lit(0)).cast("int")
            for name in fields
        ]
    )
    return (
        header_lines(lines)
        .withColumns({"header_fields": size(column_names), "places": positions})
        .drop("header")
    )


def _data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    non_blank_lines = lines.filter(~is_blank("line_text"))
    return skew_join(non_blank_lines, headers, ["file_id"], "inner").filter(
        "line_no > header_no"
    )


def _map_fields_to_columns(data_lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    columns = [
        field_value(try_element_at("fields", col("places")[index])).alias(name)
        for index, name in enumerate(fields)
    ]
    return data_lines.withColumn("fields", split_fields(col("line_text"))).select(
        "file_id", "line_no", *columns
    )
