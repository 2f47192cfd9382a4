"""Bronze layer: raw source data with an ingestion timestamp."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, current_timestamp, lit

from tillhouse.schemas import CUSTOMER_FIELDS, LOAD_TIME, ORDER_FIELDS
from tillhouse.sources.csv_files import read_csv
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def with_ingest_timestamp(
    df: DataFrame, loaded_at: datetime | None = None
) -> DataFrame:
    """Add a constant ``ingest_timestamp``: the current time, or ``loaded_at`` when replaying a past load."""
    return df.withColumn(
        LOAD_TIME, current_timestamp() if loaded_at is None else lit(loaded_at)
    )


def load_orders(
    warehouse: Warehouse, folder: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Overwrite ``bronze_orders`` with the order files in ``folder``."""
    return _load(warehouse, "bronze_orders", folder, ORDER_FIELDS, loaded_at)


def load_customers(
    warehouse: Warehouse, folder: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Overwrite ``bronze_customers`` with the customer files in ``folder``."""
    return _load(warehouse, "bronze_customers", folder, CUSTOMER_FIELDS, loaded_at)


def _load(
    warehouse: Warehouse,
    table: str,
    folder: str,
    fields: Sequence[str],
    loaded_at: datetime | None,
) -> DataFrame:
    observation = Observation()
    raw_df = with_ingest_timestamp(read_csv(warehouse.spark, folder, fields), loaded_at)
    bronze_df = warehouse.write(
        table, raw_df.observe(observation, count("*").alias("rows"))
    )
    log.info(
        "%s: %d rows, %s",
        table,
        observation.get["rows"],
        bronze_df.schema.simpleString(),
    )
    return bronze_df
