"""Replay stored data into an input directory in batches, to backfill or test the jobs that monitor it."""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, percentile_approx, pmod, unix_micros, xxhash64

from tillhouse.folders import Folder
from tillhouse.schemas import LOAD_TIME
from tillhouse.scratch import scratch_folder
from tillhouse.sources.file_lines import restore_files


@dataclass(frozen=True)
class FileReplay:
    """Batches of files staged in a scratch directory until :meth:`deliver` moves them into ``inbox``."""

    waiting: Folder
    inbox: Folder
    instalments: list[list[str]]

    @classmethod
    def of_rows(cls, df: DataFrame, instalments: int) -> Self:
        """Stage ``df`` as hash-partitioned Parquet batches. The split is deterministic but not chronological."""
        folder = scratch_folder(df.sparkSession, "replay")
        batched_df = df.withColumn(
            "instalment", pmod(xxhash64(*df.columns), lit(instalments))
        )
        batched_df.write.partitionBy("instalment").parquet((folder / "waiting").path)
        names = [f"instalment={index}" for index in range(instalments)]
        for name in set(names) - set((folder / "waiting").names()):
            df.limit(0).write.parquet((folder / "waiting" / name).path)
        return cls(
            folder / "waiting", (folder / "inbox").create(), [[name] for name in names]
        )

    @classmethod
    def of_files(cls, lines: DataFrame, instalments: int) -> Self:
        """Rebuild the CSV files from ``lines`` and stage them in batches of whole files, ordered by file ID."""
        folder = scratch_folder(lines.sparkSession, "replay")
        restore_files(lines, (folder / "waiting").path)
        names = sorted(
            (folder / "waiting").names(), key=lambda name: int(name.partition("=")[2])
        )
        batch_size = math.ceil(len(names) / instalments)
        batches = [
            names[index * batch_size : (index + 1) * batch_size]
            for index in range(instalments)
        ]
        return cls(folder / "waiting", (folder / "inbox").create(), batches)

    def deliver(self, batch_index: int) -> None:
        for name in self.instalments[batch_index]:
            (self.waiting / name).move_to(self.inbox / name)


def split_at_median_load_time(bronze: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``bronze`` into two roughly equal batches: rows loaded at or before the median load time, and the rest."""
    load_micros = unix_micros(LOAD_TIME)
    median = bronze.agg(percentile_approx(load_micros, 0.5, 100)).first()[0] or 0
    return bronze.filter(load_micros <= median), bronze.filter(load_micros > median)
