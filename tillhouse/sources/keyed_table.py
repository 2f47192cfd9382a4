"""Upserts and deletes on plain Parquet, at a cost that scales with batch size rather than table size."""

import logging
import math
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from functools import cached_property
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    floor,
    lit,
    make_valid_utf8,
    sequence,
    spark_partition_id,
    substring,
    unix_micros,
)
from pyspark.sql.types import StructType

from tillhouse.functions.arrays import count_at_most
from tillhouse.operators.dedup import deduplicate
from tillhouse.operators.joins import having_keys, lacking_keys, union_all
from tillhouse.session import (
    input_bytes,
    required_shuffle_partitions,
    repartition_if_needed,
    partitions_for_bytes,
)
from tillhouse.sources.batch_table import BatchTable
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# The change type of a changeset row: -1 for a delete, +1 for an upsert.
SIGN_COLUMN = "sign"

RANGE_BYTES = 256 << 20
MAX_CHANGE_PARTS = 64
VERSIONS_KEPT = 100

_RANGE, _VERSION = "key_range", "_version"
_SORT_KEY_CHARS = 64


def build_changeset(removed: DataFrame, added: DataFrame) -> DataFrame:
    """Build a changeset that deletes the ``removed`` rows and upserts the ``added`` rows."""
    return union_all(
        [
            added.withColumn(SIGN_COLUMN, lit(1)),
            removed.withColumn(SIGN_COLUMN, lit(-1)),
        ]
    )


class _KeyRange(NamedTuple):
    """The keys from ``low`` up to the next range. ``snapshot`` and ``changes`` map directories to sizes in bytes."""

    low: str
    snapshot: dict[str, int]
    changes: dict[str, int]

    def is_oversized(self) -> bool:
        return sum(self.snapshot.values()) > 4 * RANGE_BYTES

    def is_due(self) -> bool:
        compaction_threshold = max(sum(self.snapshot.values()), RANGE_BYTES) / 2
        return (
            sum(self.changes.values()) > compaction_threshold
            or len(self.changes) >= MAX_CHANGE_PARTS
        )


class KeyedTable:
    """A range-partitioned, merge-on-read table with one row per key. Each range has a snapshot plus change files.

    Lookups scan only the ranges that can contain the requested keys. Data files are immutable, so an interrupted
    commit leaves the last committed version readable. A range is compacted, and split if it has grown, once its
    changes exceed half its size or span too many parts. Null is a valid key value.
    """

    def __init__(self, warehouse: Warehouse, name: str, keys: Sequence[str]):
        self.warehouse = warehouse
        self.name = name
        self.keys = list(keys)
        self._folder = warehouse.location(name)
        self._batches = BatchTable(self._folder)
        # Maps each snapshot created by this writer to the last version known to reference it.
        self._own_snapshots: dict[str, float] = {}

    @property
    def version(self) -> int | None:
        """The latest committed version, or ``None`` before the first commit."""
        return self._batches.last_batch()

    @property
    def progress(self) -> dict:
        """The input progress recorded by the latest commit."""
        version = self.version
        return {} if version is None else self._batches.note(version)["progress"]

    def commit(self, rows: DataFrame, progress: dict | None = None) -> None:
        """Atomically upsert ``rows`` and record ``progress``.

        If :data:`SIGN_COLUMN` is present, keys with a negative sign are deleted before the other rows are upserted.
        The first commit sizes the ranges from its input size, then splits any that turn out oversized.
        """
        rows = rows.withColumn(
            SIGN_COLUMN,
            col(SIGN_COLUMN).cast("int") if SIGN_COLUMN in rows.columns else lit(1),
        )
        last_version = self.version
        if last_version is None:
            rows = rows.filter(col(SIGN_COLUMN) > 0).drop(SIGN_COLUMN)
            self._rewrite(
                0, rows, input_bytes(rows), [_KeyRange("", {}, {})], {0}, progress or {}
            )
            self._compact(0, _KeyRange.is_oversized)
            return

        ranges = self._ranges(last_version)
        df = rows.withColumns(
            {
                _VERSION: lit(last_version + 1),
                _RANGE: _place(ranges, _range_sort_key(rows, self.keys)),
            }
        )
        parts = self._write(
            last_version + 1, df.hint("rebalance", _RANGE) if len(ranges) > 1 else df
        )
        for index, part in parts.items():
            ranges[int(index)].changes.update(part)
        change_paths = [path for part in parts.values() for path in part]
        self._batches.finish(
            last_version + 1,
            self._schema,
            ranges=ranges,
            changes=change_paths,
            progress=progress or {},
        )
        log.info(
            "%s: version %d changes %d of %d ranges",
            self.name,
            last_version + 1,
            len(parts),
            len(ranges),
        )
        self._compact(last_version + 1, _KeyRange.is_due)

    def read(
        self, version: int | None = None, keys_in: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of ``version``, or the latest version by default.

        If the materialized DataFrame ``keys_in`` is given, return only the rows that match it on the
        leading key columns it contains.
        """
        version = self.version if version is None else version
        if version is None:
            raise FileNotFoundError(f"nothing has been stored in {self.name} yet")
        ranges = self._ranges(version)
        if keys_in is None:
            return self._rows(ranges)

        keys_df = keys_in.select(*takewhile(keys_in.columns.__contains__, self.keys))
        if len(ranges) > 1:
            first_range, last_range = (
                _place(ranges, _range_sort_key(keys_df, keys_df.columns, suffix))
                for suffix in "\0\1"
            )
            range_indices = (
                keys_df.select(explode(sequence(first_range, last_range)))
                .distinct()
                .collect()
            )
            ranges = [ranges[index] for (index,) in range_indices]
        return self._rows(ranges, keys_df)

    def changes(self, since: int, until: int) -> DataFrame:
        """Return the changes, with :data:`SIGN_COLUMN`, from version ``since`` (exclusive) to ``until`` (inclusive)."""
        paths = [
            path
            for version in range(since + 1, until + 1)
            for path in self._batches.note(version)["changes"]
        ]
        return self._scan(paths).drop(_VERSION)

    @cached_property
    def _schema(self) -> StructType:
        return self._batches.schema(0)

    def _ranges(self, version: int) -> list[_KeyRange]:
        return [_KeyRange(*entry) for entry in self._batches.note(version)["ranges"]]

    def _rows(
        self, ranges: Sequence[_KeyRange], keys_df: DataFrame | None = None
    ) -> DataFrame:
        snapshots = [path for key_range in ranges for path in key_range.snapshot]
        changes = [path for key_range in ranges for path in key_range.changes]

        def merge_changes(rows: DataFrame) -> DataFrame:
            if changes:
                partitioned_df = repartition_if_needed(
                    rows, self.keys, required_shuffle_partitions(rows)
                )
                rows = deduplicate(
                    partitioned_df, self.keys, [desc(_VERSION), desc(SIGN_COLUMN)]
                )
            return rows.filter(~col(SIGN_COLUMN).eqNullSafe(-1))

        if keys_df is not None:
            rows = merge_changes(
                having_keys(
                    self._scan(snapshots + changes),
                    keys_df,
                    may_be_hot=keys_df.columns != self.keys,
                )
            )
        elif changes:
            changes_df = self._scan(changes)
            rows = lacking_keys(
                self._scan(snapshots), changes_df.select(self.keys)
            ).unionByName(merge_changes(changes_df))
        else:
            rows = self._scan(snapshots)
        return rows.select(self._schema.names)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        """Read the given directories. Sign and version are null for snapshot rows."""
        schema = (
            StructType([*self._schema])
            .add(SIGN_COLUMN, "integer")
            .add(_VERSION, "integer")
        )
        return self.warehouse.spark.read.schema(schema).parquet(
            *[(self._folder / path).path for path in paths]
        )

    def _write(self, version: int, df: DataFrame) -> dict[str, dict[str, int]]:
        """Write ``df`` partitioned by key range and return each partition's path and size in bytes."""
        folder = self._batches.folder(version)
        df.write.option("partitionOverwriteMode", "static").parquet(
            folder.path, "overwrite", _RANGE
        )
        parts = {name.partition("=")[2]: folder / name for name in folder.names()}
        return {
            label: {part.path_from(self._folder): part.size()}
            for label, part in parts.items()
        }

    def _compact(
        self, last_version: int, needs_compaction: Callable[[_KeyRange], bool]
    ) -> None:
        ranges = self._ranges(last_version)
        if to_compact := {
            index: key_range
            for index, key_range in enumerate(ranges)
            if needs_compaction(key_range)
        }:
            size = sum(
                sum((key_range.snapshot | key_range.changes).values())
                for key_range in to_compact.values()
            )
            self._rewrite(
                last_version + 1,
                self._rows(list(to_compact.values())),
                size,
                ranges,
                to_compact,
                self.progress,
            )
            self._retire(
                [
                    path
                    for key_range in to_compact.values()
                    for path in key_range.snapshot
                ],
                last_version,
            )

    def _rewrite(
        self,
        version: int,
        rows: DataFrame,
        size: int,
        ranges: list[_KeyRange],
        indices: Collection[int],
        progress: dict,
    ) -> None:
        """Write ``rows`` (about ``size`` bytes) as new snapshots that replace the ranges at ``indices``.

        A range is too large for one task, so it is written by several tasks with consecutive partition IDs.
        """
        sort_key = _range_sort_key(rows, self.keys)
        num_ranges = math.ceil(size / RANGE_BYTES)
        needs_split = num_ranges > len(indices)
        tasks_per_range = partitions_for_bytes(size / max(num_ranges, 1))
        label = concat_ws(
            "_",
            _place(ranges, sort_key),
            floor(spark_partition_id() / tasks_per_range) if needs_split else lit(0),
        )
        clustered_df = (
            rows.repartitionByRange(num_ranges * tasks_per_range, sort_key)
            if num_ranges > 1
            else rows
        )
        parts = self._write(version, clustered_df.withColumn(_RANGE, label))
        lower_bounds = dict.fromkeys(parts, "")
        if needs_split and parts:
            written_df = rows.sparkSession.read.parquet(
                self._batches.folder(version).path
            )
            lower_bounds = dict(
                written_df.groupBy(_RANGE).agg(F.min(sort_key)).collect()
            )

        replacements = defaultdict(list)
        for name in sorted(parts, key=lower_bounds.get):
            replacements[int(name.partition("_")[0])].append(
                _KeyRange(lower_bounds[name], parts[name], {})
            )
        new_ranges = []
        for index, key_range in enumerate(ranges):
            first, *rest = (
                (replacements[index] or [_KeyRange("", {}, {})])
                if index in indices
                else [key_range]
            )
            new_ranges += [first._replace(low=key_range.low), *rest]
        self._batches.finish(
            version, rows.schema, ranges=new_ranges, changes=[], progress=progress
        )
        self._own_snapshots |= {
            path: math.inf for part in parts.values() for path in part
        }
        log.info(
            "%s: version %d rewrites %d ranges as %d",
            self.name,
            version,
            len(indices),
            len(parts),
        )

    def _retire(self, snapshots: Sequence[str], last_used: int) -> None:
        """Mark ``snapshots`` as superseded and delete this writer's own after :data:`VERSIONS_KEPT` versions unused."""
        self._own_snapshots |= dict.fromkeys(
            self._own_snapshots.keys() & snapshots, last_used
        )
        for path in [
            path
            for path, version in self._own_snapshots.items()
            if version + VERSIONS_KEPT <= last_used
        ]:
            (self._folder / path).remove()
            del self._own_snapshots[path]


def _range_sort_key(rows: DataFrame, keys: Sequence[str], suffix: str = "\0") -> Column:
    """Encode ``keys`` as a short string for range partitioning. Rows with equal leading keys share a prefix."""
    dtypes = dict(rows.dtypes)
    values = [
        (unix_micros(key) if dtypes[key] == "timestamp" else col(key)).cast("string")
        for key in keys
    ]
    prefixes = [
        coalesce(substring(value, 1, _SORT_KEY_CHARS), lit("")) for value in values
    ]
    return concat(make_valid_utf8(concat_ws("\0", *prefixes)), lit(suffix))


def _place(ranges: Sequence[_KeyRange], sort_key: Column) -> Column:
    """Return the index of the range that contains ``sort_key``, as built by :func:`_range_sort_key`."""
    return count_at_most([key_range.low for key_range in ranges[1:]], sort_key)
