"""Golden customer records, built by field-level survivorship across all record versions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from tillhouse.functions.text import empty_to_null
from tillhouse.rules import CUSTOMERS, CustomerRules
from tillhouse.schemas import LOAD_TIME


def build_golden_records(
    bronze: DataFrame, rules: CustomerRules = CUSTOMERS
) -> DataFrame:
    """Return each field's latest valid, cleaned value per customer id, breaking load-time ties by greatest value.

    Silver uses the entire latest record, so one invalid update can null a field or drop the customer.
    This keeps the last valid value instead, so a field is null only if no version had a valid value.
    """
    cleaned_values = rules.values()
    failure_conditions = rules.failures()
    attributes = rules.fields[1:]

    def get_valid_value(name: str) -> Column:
        value = cleaned_values.get(name, empty_to_null(col(name)))
        return (
            when(~failure_conditions[name], value)
            if name in failure_conditions
            else value
        ).alias(name)

    def get_latest_non_null(name: str) -> Column:
        return F.max(when(col(name).isNotNull(), struct(LOAD_TIME, name)))[name].alias(
            name
        )

    return (
        rules.prepare(bronze)
        .filter(col(rules.key) != "")
        .select(rules.key, LOAD_TIME, *map(get_valid_value, attributes))
        .groupBy(rules.key)
        .agg(*map(get_latest_non_null, attributes), count("*").alias("records"))
    )
