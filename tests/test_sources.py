"""Test file readers and table storage. Malformed lines and partially written files are synthetic."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, input_file_name, lit, raise_error, when

from tests.support import (
    assert_data_equal,
    make_file_lines_df,
    get_file_mtimes,
    make_df,
    collect_sorted_rows,
    create_session_with_conf,
)
from tillhouse.folders import Folder
from tillhouse.functions.csv_text import normalise_for_spark_csv
from tillhouse.scratch import clear_scratch, materialize, scratch_folder
from tillhouse.session import run_concurrently
from tillhouse.sources import keyed_table
from tillhouse.sources.batch_table import BatchTable
from tillhouse.sources.csv_files import (
    list_part_files,
    read_csv,
    read_csv_inferred,
    with_file_id,
)
from tillhouse.sources.file_lines import fingerprint_files, read_lines, restore_files
from tillhouse.sources.keyed_table import KeyedTable, build_changeset
from tillhouse.sources.replay import FileReplay, split_at_median_load_time
from tillhouse.sources.warehouse import Warehouse


def make_key_value_df(spark, *rows):
    return make_df(spark, rows, "key string, value int")


def drop_from_catalog(warehouse, table):
    """Drop the table from the catalog but keep its files, simulating an application restart."""
    warehouse.spark.sql(f"DROP VIEW {warehouse.full_name(table)}")
    warehouse.spark.sql(f"DROP TABLE {warehouse.full_name(table)}_copy1")
    return Warehouse(warehouse.spark, warehouse.root.path)


class TestCsvFiles:
    def test_columns_are_mapped_by_position(self, spark, tmp_path):
        (tmp_path / "shop.csv").write_bytes(
            b'B,A\r\n1,"x, \\"y\\""\r\n\r\n2\r\n3, ,extra\r\n4,""\r\n'
        )
        df = read_csv(spark, str(tmp_path), ["a", "b"])
        assert collect_sorted_rows(df) == [
            ("1", 'x, "y"'),
            ("2", None),
            ("3", " "),
            ("4", None),
        ]

    @pytest.mark.parametrize("line_end", ["\n", "\r\n"])
    def test_embedded_carriage_return_does_not_split_line(
        self, spark, tmp_path, line_end
    ):
        lines = ["a,b", '"x\ry",1', "2,", "3,z"]
        (tmp_path / "shop.csv").write_bytes(line_end.join([*lines, ""]).encode())
        assert collect_sorted_rows(read_csv(spark, str(tmp_path), ["a", "b"])) == [
            ("2", None),
            ("3", "z"),
            ("x\ry", "1"),
        ]
        assert collect_sorted_rows(
            read_lines(spark, str(tmp_path)), "line_no", "line_text"
        ) == list(enumerate(lines, 1))

    def test_types_can_be_inferred(self, spark, tmp_path):
        (tmp_path / "shop.csv").write_text("id;price;note\n1;2.5;a\n2;;3\n")
        dtypes = read_csv_inferred(spark, str(tmp_path), ";").dtypes
        assert dtypes == [("id", "int"), ("price", "double"), ("note", "string")]

    def test_file_ids_are_unique_except_for_parts_of_same_file(self, spark, tmp_path):
        (tmp_path / "file_id=7").mkdir()
        for name in (
            "orders-2024-01-05",
            "orders-2024-02-05",
            "till + [100%]",
            "file_id=7/a",
            "file_id=7/b",
        ):
            (tmp_path / f"{name}.csv").write_text("a\nx\n")
        ids = collect_sorted_rows(
            with_file_id(read_csv(spark, str(tmp_path), ["a"])), "file_id"
        )
        assert ids == collect_sorted_rows(
            list_part_files(spark, str(tmp_path)), "file_id"
        )
        assert (len(set(ids)), ids.count((7,))) == (4, 2)


class TestFileLines:
    def test_large_file_round_trips_through_part_files(self, spark, tmp_path):
        session = create_session_with_conf(
            spark, {"spark.sql.files.maxPartitionBytes": "50000"}
        )
        lines_df = make_file_lines_df(
            session, {1: ["", "n", *map(str, range(50_000))], -2: ["n", " é ", ""]}
        )
        restore_files(lines_df, str(tmp_path))
        assert len(get_file_mtimes(tmp_path / "file_id=1")) == 3
        assert_data_equal(read_lines(session, str(tmp_path)), lines_df)
        assert read_csv(session, str(tmp_path), ["n"]).count() == 50_001

    def test_normalise_for_spark_csv_preserves_values_spark_would_misparse(
        self, spark, tmp_path
    ):
        lines_df = make_file_lines_df(
            spark, {1: ["a,b", "\t", '1,"', '2,"x,"', '3,"\\""']}
        )
        restore_files(
            lines_df.withColumn("line_text", normalise_for_spark_csv(col("line_text"))),
            str(tmp_path),
        )
        df = read_csv(spark, str(tmp_path), ["a", "b"])
        assert collect_sorted_rows(df) == [
            ("\t", None),
            ("1", None),
            ("2", "x,"),
            ("3", '"'),
        ]

    def test_fingerprint_reflects_content_order_and_duplicates_but_ignores_line_number_gaps(
        self, spark
    ):
        lines_by_file = {1: "abc", 2: "abc", 3: "acb", 4: "abccc", 5: "ab"}
        lines_df = make_file_lines_df(spark, lines_by_file).selectExpr(
            "file_id", "line_no * file_id * 9000 AS line_no", "line_text"
        )
        fingerprints = dict(
            collect_sorted_rows(fingerprint_files(lines_df), "file_id", "fingerprint")
        )
        assert fingerprints[1] == fingerprints[2]
        assert len(set(fingerprints.values())) == 4


class TestWarehouse:
    def test_write_overwrites_table(self, spark, warehouse):
        warehouse.write("silver_things", make_key_value_df(spark, ("old", 1)))
        warehouse.write("silver_things", make_key_value_df(spark, ("new", 2)))
        assert collect_sorted_rows(
            spark.table(f"{warehouse.name}_silver.silver_things")
        ) == [("new", 2)]

    def test_name_format_and_catalog_are_configurable(self, spark, tmp_path):
        warehouse = Warehouse(
            spark, str(tmp_path / "it's here"), "chosen", "orc", "spark_catalog"
        )
        warehouse.write("gold_things", make_key_value_df(spark, ("a", 1)))
        assert collect_sorted_rows(
            spark.table("spark_catalog.chosen_gold.gold_things")
        ) == [("a", 1)]
        assert {path.suffix for path in get_file_mtimes(tmp_path)} == {".orc"}

    def test_table_name_requires_layer_prefix(self, spark, warehouse):
        with pytest.raises(ValueError, match="must start with"):
            warehouse.write("things", make_key_value_df(spark))

    @pytest.mark.parametrize("partition_by", [None, "value"])
    def test_read_recovers_table_missing_from_catalog(
        self, spark, warehouse, partition_by
    ):
        df = make_key_value_df(spark, ("a", 1), ("b", None))
        warehouse.write("gold_things", df, partition_by)
        assert_data_equal(
            drop_from_catalog(warehouse, "gold_things").read("gold_things"), df
        )

    @pytest.mark.parametrize("partition_by", [None, "value"])
    def test_failed_write_preserves_existing_data_and_can_be_retried(
        self, spark, warehouse, partition_by
    ):
        def make_new_df(fail_at):
            key = when(col("id") == fail_at, raise_error("disk full")).otherwise("new")
            return spark.range(4, numPartitions=2).select(
                key.alias("key"), lit(2).alias("value")
            )

        for write_index in range(2):
            old_rows = collect_sorted_rows(
                warehouse.write(
                    "gold_things",
                    make_key_value_df(spark, ("old", write_index)),
                    partition_by,
                )
            )
            with pytest.raises(Exception, match="disk full"):
                warehouse.write("gold_things", make_new_df(fail_at=3), partition_by)
            assert (
                collect_sorted_rows(spark.table(warehouse.full_name("gold_things")))
                == old_rows
            )
            assert (
                collect_sorted_rows(
                    Warehouse(spark, warehouse.root.path).read("gold_things")
                )
                == old_rows
            )
        assert (
            collect_sorted_rows(
                warehouse.write("gold_things", make_new_df(fail_at=-1), partition_by)
            )
            == [("new", 2)] * 4
        )

    def test_table_can_be_overwritten_from_itself_with_new_schema(
        self, spark, warehouse
    ):
        old_df = warehouse.write("gold_things", make_key_value_df(spark, ("a", 1)))
        assert collect_sorted_rows(
            warehouse.write("gold_things", old_df.selectExpr("value + 0.5d AS more"))
        ) == [(1.5,)]
        assert collect_sorted_rows(old_df) == [("a", 1)]

    def test_write_removes_stale_partitions_in_dynamic_overwrite_mode(
        self, spark, tmp_path
    ):
        session = create_session_with_conf(
            spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
        )
        warehouse = Warehouse(session, str(tmp_path))
        warehouse.write("gold_things", make_key_value_df(session, ("a", 1)), "value")
        assert collect_sorted_rows(
            warehouse.write(
                "gold_things", make_key_value_df(session, ("b", 2)), "value"
            )
        ) == [("b", 2)]


class TestBatchTable:
    def test_writes_are_idempotent_and_uncommitted_batches_are_ignored(
        self, spark, tmp_path
    ):
        table = BatchTable(Folder(spark, str(tmp_path)))
        table.write(0, make_key_value_df(spark, ("a", 1)))
        table.write(0, make_key_value_df(spark, ("again", 1)))
        make_key_value_df(spark, ("cut short", 2)).write.parquet(table.folder(1).path)
        assert collect_sorted_rows(table.read()) == [("a", 1, 0)]

        BatchTable(Folder(spark, str(tmp_path))).write(
            1, make_key_value_df(spark, ("b", 2))
        )
        assert collect_sorted_rows(table.read()) == [("a", 1, 0), ("b", 2, 1)]

    def test_read_raises_before_first_batch(self, spark, tmp_path):
        with pytest.raises(FileNotFoundError):
            BatchTable(Folder(spark, str(tmp_path))).read()


class TestKeyedTable:
    @pytest.fixture
    def table(self, spark, warehouse):
        table = KeyedTable(warehouse, "silver_things", ["key"])
        table.commit(
            make_key_value_df(spark, ("a", 1), ("b", 1), (None, 1)),
            progress={"step": 0},
        )
        return table

    def test_upserts_and_deletes_preserve_earlier_versions(
        self, spark, tmp_path, table
    ):
        mtimes_before = get_file_mtimes(tmp_path)
        changeset_df = build_changeset(
            removed=make_key_value_df(spark, ("a", 1), (None, 1)),
            added=make_key_value_df(spark, (None, 2), ("c", 2)),
        )
        table.commit(changeset_df, progress={"step": 1})
        assert collect_sorted_rows(table.read()) == [(None, 2), ("b", 1), ("c", 2)]
        keys_df = make_key_value_df(spark, (None, 0), ("a", 0), ("b", 0), ("b", 0))
        assert collect_sorted_rows(table.read(keys_in=keys_df)) == [(None, 2), ("b", 1)]
        assert collect_sorted_rows(table.read(version=0)) == [
            (None, 1),
            ("a", 1),
            ("b", 1),
        ]
        assert_data_equal(table.changes(0, 1), changeset_df)
        assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()

    def test_changes_are_compacted_into_snapshot_at_threshold(
        self, spark, table, monkeypatch
    ):
        monkeypatch.setattr(keyed_table, "MAX_CHANGE_PARTS", 2)
        for step in (1, 2):
            table.commit(
                make_key_value_df(spark, ("a", 10 * step)), progress={"step": step}
            )
        assert {Path(file).parents[1].name for file in table.read().inputFiles()} == {
            "batch=3"
        }
        assert collect_sorted_rows(table.read()) == [(None, 1), ("a", 20), ("b", 1)]
        assert table.progress == {"step": 2}
        assert collect_sorted_rows(table.changes(0, 3)) == [("a", 10, 1), ("a", 20, 1)]
        assert table.changes(2, 3).isEmpty()

    @pytest.fixture
    def large(self, any_size, tmp_path, monkeypatch):
        """Return a table with many key ranges, whose first key column is null in a third of the rows."""
        monkeypatch.setattr(keyed_table, "RANGE_BYTES", 4000)
        monkeypatch.setattr(keyed_table, "input_bytes", lambda _: 24 * 4000)
        table = KeyedTable(
            Warehouse(any_size, str(tmp_path)), "silver_things", ["owner", "key"]
        )
        ids_df = any_size.range(-1000, 5000)
        table.commit(
            ids_df.selectExpr(
                "IF(id < 1000, NULL, id DIV 2) AS owner", "id AS key", "0L AS value"
            )
        )
        return table

    def test_each_range_is_written_by_multiple_tasks(
        self, spark, warehouse, monkeypatch
    ):
        monkeypatch.setattr(keyed_table, "RANGE_BYTES", 32 << 20)
        monkeypatch.setattr(keyed_table, "input_bytes", lambda _: 64 << 20)
        table = KeyedTable(warehouse, "silver_things", ["key"])
        df = spark.range(4000).toDF("key")
        table.commit(df)
        rows_per_file = dict(
            collect_sorted_rows(
                table.read()
                .select(input_file_name().alias("file"))
                .groupBy("file")
                .count()
            )
        )
        assert len({Path(file).parent for file in rows_per_file}) == 2
        assert max(rows_per_file.values()) < 1000
        assert_data_equal(table.read(keys_in=df), df)
        assert len(table.read(keys_in=df.filter("key = 7")).inputFiles()) == 4

    def test_small_key_lookup_prunes_most_files(self, any_size, large):
        keys_df = make_df(
            any_size,
            [(None, 5), (700, 1400), (700, 7), (-1, 0)],
            "owner long, key long",
        )
        result_df = large.read(keys_in=keys_df)
        assert collect_sorted_rows(result_df) == [(None, 5, 0), (700, 1400, 0)]
        assert len(result_df.inputFiles()) <= len(large.read().inputFiles()) / 5

    def test_key_prefix_lookup_spans_multiple_ranges(self, any_size, large):
        result_df = large.read(
            keys_in=make_df(any_size, [(None,), (700,)], "owner long")
        )
        assert [key for (key,) in collect_sorted_rows(result_df, "key")] == [
            *range(-1000, 1000),
            1400,
            1401,
        ]
        assert 5 < len(result_df.inputFiles()) < len(large.read().inputFiles()) / 2

    def test_only_heavily_modified_range_is_rewritten_and_split(self, any_size, large):
        files_before = set(large.read().inputFiles())
        added_df = any_size.range(5000, 7000).selectExpr(
            "700L owner", "id key", "xxhash64(id) value"
        )
        large.commit(
            build_changeset(
                removed=make_df(any_size, [(None, 5)], "owner long, key long"),
                added=added_df,
            )
        )
        files_after = set(large.read().inputFiles())
        assert (
            len(files_before - files_after) == 1 and len(files_after - files_before) > 3
        )
        assert large.read().count() == 7999
        assert_data_equal(large.read(keys_in=added_df), added_df)

    def test_writer_expires_only_its_own_old_snapshots(
        self, spark, warehouse, table, monkeypatch
    ):
        monkeypatch.setattr(keyed_table, "MAX_CHANGE_PARTS", 1)
        monkeypatch.setattr(keyed_table, "VERSIONS_KEPT", 2)
        reopened_table = KeyedTable(warehouse, table.name, table.keys)
        for step in range(3):
            reopened_table.commit(make_key_value_df(spark, ("a", step)))
        batches_dir = warehouse.location(table.name) / "rows"
        assert [
            version
            for version in range(7)
            if not (batches_dir / f"batch={version}").names()
        ] == [2]
        assert collect_sorted_rows(reopened_table.read(version=4)) == [
            (None, 1),
            ("a", 1),
            ("b", 1),
        ]


class TestReplay:
    def test_replay_delivers_all_rows_across_batches(self, spark, hostile):
        replay = FileReplay.of_rows(hostile.order_feed, instalments=2)
        assert not replay.inbox.names()
        for batch_index in range(2):
            replay.deliver(batch_index)
        assert_data_equal(
            spark.read.parquet(replay.inbox.path).drop("instalment"), hostile.order_feed
        )

    def test_split_at_median_load_time_preserves_all_rows(self, hostile):
        earlier_df, later_df = split_at_median_load_time(hostile.order_feed)
        assert not earlier_df.isEmpty() and not later_df.isEmpty()
        assert_data_equal(earlier_df.union(later_df), hostile.order_feed)


class TestWorkingSpace:
    def test_scratch_uses_checkpoint_dir_and_cleanup_preserves_unrelated_files(
        self, spark, tmp_path
    ):
        session = create_session_with_conf(
            spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
        )
        session.conf.set("spark.checkpoint.dir", str(tmp_path))
        (tmp_path / "from another job").touch()
        assert materialize(session.range(3)).count() == 3
        assert get_file_mtimes(tmp_path)
        clear_scratch(session)
        assert [path.name for path in tmp_path.iterdir()] == ["from another job"]

    def test_scratch_requires_checkpoint_dir_on_cluster(self):
        cluster_session = SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch_folder(cluster_session, "rows")


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
