"""Cleaning rules shared by the batch, incremental, streaming and audit jobs.

Both sources are cleaned in the same three steps: deduplicate to one version per key, validate that
version, and convert its strings to typed, standardized values. The order matters: deduplicating
before validation ensures that an older version never replaces an invalid newer one.
"""

import tomllib
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from pathlib import Path
from typing import ClassVar, NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit, trim, upper, when

from tillhouse.functions.dates import DATE_FORMATS, validate_date_formats, parse_date
from tillhouse.functions.numbers import (
    digits_to_int,
    line_total,
    to_double,
    to_integer,
    to_price,
)
from tillhouse.functions.text import is_email, is_missing, recode, trim_upper
from tillhouse.operators.dedup import (
    flag_first_per_key,
    deduplicate,
    repartition_and_deduplicate,
)
from tillhouse.schemas import CUSTOMER_FIELDS, LOAD_TIME, ORDER_FIELDS

# Maps upper-cased category spellings to their canonical category.
CATEGORY_SPELLINGS = {
    "ELECTRONIC": "ELECTRONICS",
    "HOME AND LIVING": "HOME & LIVING",
    "FASHION": "CLOTHING",
}

# Maps non-numeric point-of-sale discount strings to fractions. '5%' has always been mapped
# to 0; the discount_mapping_impact query shows the effect of parsing it as 0.05 instead.
DISCOUNT_WORDS = {"ten": 0.1, "5%": 0.0, "10%": 0.1}

# Codes for upper-cased gender values, and the default for unmapped values.
GENDER_CODES = {"MALE": "M", "FEMALE": "F"}
UNKNOWN_GENDER = "U"

# Valid customer statuses, and the default for any other value.
STATUSES = ("ACTIVE", "INACTIVE")
UNKNOWN_STATUS = "UNKNOWN"

# An order is on time if it is loaded at most this many days after its order date.
GRACE_DAYS = 3

# Maps each order field that can fail validation to its data quality metric name.
ERROR_METRIC_NAMES = {
    "order_date": "bad_dates",
    "quantity": "bad_quantities",
    "unit_price": "bad_prices",
    "discount": "bad_discounts",
}

_Setting = Mapping[str, str | float] | Sequence[str]


def _extend_setting(setting: _Setting, additions: _Setting) -> _Setting:
    if isinstance(setting, Mapping) and isinstance(additions, Mapping):
        return {**setting, **additions}
    if isinstance(setting, Sequence) and isinstance(additions, list | tuple):
        return (*setting, *[entry for entry in additions if entry not in setting])
    raise ValueError(f"{additions!r} is not of the same kind as {setting!r}")


class CleaningRules(ABC):
    """Base class for the rules that transform one source from bronze to silver."""

    source: ClassVar[str]
    fields: ClassVar[Sequence[str]]
    silver_columns: ClassVar[Sequence[str]]
    converted_fields: ClassVar[Sequence[str]]

    @property
    def key(self) -> str:
        """The name of the business key column."""
        return self.fields[0]

    def extended(self, **additions: _Setting) -> Self:
        """Return a copy with the named settings extended: mappings add or override keys, and lists append new entries."""
        if unknown := additions.keys() - vars(self).keys():
            raise ValueError(
                f"rules for {self.source} have the settings {list(vars(self))}, not {sorted(unknown)}"
            )
        return replace(
            self,
            **{
                name: _extend_setting(getattr(self, name), entries)
                for name, entries in additions.items()
            },
        )

    def prepared_fields(self) -> list[Column]:
        """Return the string columns in the form used for deduplication and validation."""
        return [col(name) for name in self.fields]

    def prepare(self, bronze: DataFrame) -> DataFrame:
        """Select the :meth:`prepared_fields` and the load timestamp from the bronze rows."""
        return bronze.select(*self.prepared_fields(), LOAD_TIME)

    def precedence(self, resolve_column: Callable[[str], Column] = col) -> list[Column]:
        """Return the deterministic sort order for deduplication: latest load first, then each non-key field ascending.

        ``resolve_column`` maps a field name to its prepared string column, for rows that store it elsewhere.
        """
        return [
            desc(LOAD_TIME),
            *[resolve_column(name).asc_nulls_last() for name in self.fields[1:]],
        ]

    def latest(self, bronze: DataFrame) -> DataFrame:
        """Return the latest version of each key, before validation and conversion. Null keys are treated as one key."""
        return repartition_and_deduplicate(
            self.prepare(bronze), [self.key], self.precedence()
        )

    def latest_per_load(self, bronze: DataFrame) -> DataFrame:
        """Deduplicate by key within each load, giving each key's version history."""
        return deduplicate(
            self.prepare(bronze), [self.key, LOAD_TIME], self.precedence()
        )

    def flag_latest(self, bronze: DataFrame) -> DataFrame:
        """Return all versions, with ``chosen`` set to true on those that :meth:`latest` returns."""
        return flag_first_per_key(
            self.prepare(bronze), [self.key], self.precedence(), "chosen"
        )

    @abstractmethod
    def accepts(self) -> Column:
        """Return a non-null predicate that is true for prepared rows that are valid for silver."""

    @abstractmethod
    def rejection(self) -> Column:
        """Return the rejection reason for a row that fails validation."""

    @abstractmethod
    def values(self) -> dict[str, Column]:
        """Return the cleaning expression for each field that has its own rule."""

    @abstractmethod
    def failures(self) -> dict[str, Column]:
        """Return a predicate for each field whose rule can fail, true when a prepared row yields no usable value."""

    @abstractmethod
    def convert(self, prepared: DataFrame) -> DataFrame:
        """Replace ``converted_fields`` with their cleaned values and add any derived columns, keeping all rows."""

    def finish(self, prepared: DataFrame, **extra_columns: Column) -> DataFrame:
        """Validate each prepared row independently and convert the valid rows to silver.

        ``extra_columns`` are computed from the raw strings, before conversion.
        """
        return self.convert(
            prepared.filter(self.accepts()).withColumns(extra_columns)
        ).select(*self.silver_columns, *extra_columns)

    def clean(self, bronze: DataFrame, **extra_columns: Column) -> DataFrame:
        """Transform a bronze table to silver in one shuffle. See :meth:`finish` for ``extra_columns``."""
        return self.finish(self.latest(bronze), **extra_columns)


@dataclass(frozen=True)
class OrderRules(CleaningRules):
    """Cleaning rules for orders. A valid quantity is required, ids are compared as is, and the total is recomputed."""

    source = "orders"
    fields = ORDER_FIELDS
    silver_columns = (*ORDER_FIELDS, LOAD_TIME)
    converted_fields = (
        "order_date",
        "category",
        "quantity",
        "unit_price",
        "discount",
        "total_amount",
    )

    date_layouts: Sequence[str] = DATE_FORMATS
    category_spellings: Mapping[str, str] = field(
        default_factory=CATEGORY_SPELLINGS.copy
    )
    discount_words: Mapping[str, float] = field(default_factory=DISCOUNT_WORDS.copy)

    def __post_init__(self) -> None:
        validate_date_formats(self.date_layouts)
        if not all(
            isinstance(fraction, int | float)
            for fraction in self.discount_words.values()
        ):
            raise ValueError(
                f"discount words must stand for numbers: {self.discount_words}"
            )

    def accepts(self) -> Column:
        return coalesce(to_integer(col("quantity")) >= 0, lit(False))

    def rejection(self) -> Column:
        return (
            when(col("quantity").isNull(), "missing_quantity")
            .when(to_integer(col("quantity")) < 0, "negative_quantity")
            .otherwise("unreadable_quantity")
        )

    def values(self) -> dict[str, Column]:
        category = trim_upper("category")
        discount = coalesce("discount", lit("0"))
        return {
            "order_date": parse_date(col("order_date"), self.date_layouts),
            "category": recode(category, self.category_spellings, default=category),
            "quantity": to_integer(col("quantity")),
            "unit_price": to_price(col("unit_price")),
            "discount": recode(
                discount, self.discount_words, default=to_double(discount)
            ),
        }

    def failures(self) -> dict[str, Column]:
        values = self.values()
        return {
            name: ~self.accepts() if name == "quantity" else values[name].isNull()
            for name in ERROR_METRIC_NAMES
        }

    def convert(self, prepared: DataFrame) -> DataFrame:
        total = line_total(col("quantity"), col("unit_price"), col("discount"))
        return prepared.withColumns(self.values()).withColumn("total_amount", total)

    def faults(self) -> dict[str, Column]:
        """Return the :meth:`failures` predicates keyed by data quality metric name."""
        return {
            ERROR_METRIC_NAMES[name]: is_invalid
            for name, is_invalid in self.failures().items()
        }


@dataclass(frozen=True)
class CustomerRules(CleaningRules):
    """Cleaning rules for customers. A valid email is required, and all fields, including the id, are trimmed first."""

    source = "customers"
    fields = CUSTOMER_FIELDS
    silver_columns = (
        "customer_id",
        "customer_name",
        "email",
        "phone",
        "gender",
        "city",
        "state",
        "loyalty_points",
        "status",
        LOAD_TIME,
        "email_valid",
        "date_of_birth",
        "registration_date",
    )
    converted_fields = (
        "gender",
        "date_of_birth",
        "registration_date",
        "loyalty_points",
        "status",
    )

    date_layouts: Sequence[str] = DATE_FORMATS
    gender_codes: Mapping[str, str] = field(default_factory=GENDER_CODES.copy)
    statuses: Sequence[str] = STATUSES

    def __post_init__(self) -> None:
        validate_date_formats(self.date_layouts)

    def prepared_fields(self) -> list[Column]:
        return [trim(name).alias(name) for name in self.fields]

    def accepts(self) -> Column:
        return is_email(col("email"))

    def rejection(self) -> Column:
        return when(is_missing("email"), "missing_email").otherwise("invalid_email")

    def values(self) -> dict[str, Column]:
        return {
            "gender": recode(
                upper("gender"), self.gender_codes, default=lit(UNKNOWN_GENDER)
            ),
            "date_of_birth": parse_date(col("date_of_birth"), self.date_layouts),
            "registration_date": parse_date(
                col("registration_date"), self.date_layouts
            ),
            "loyalty_points": digits_to_int(col("loyalty_points")),
            "status": recode(
                upper("status"),
                {name: name for name in self.statuses},
                default=lit(UNKNOWN_STATUS),
            ),
        }

    def failures(self) -> dict[str, Column]:
        values = self.values()
        return {
            "email": ~self.accepts(),
            "gender": values["gender"] == UNKNOWN_GENDER,
            **{
                name: values[name].isNull()
                for name in ("date_of_birth", "registration_date", "loyalty_points")
            },
            "status": values["status"] == UNKNOWN_STATUS,
        }

    def convert(self, prepared: DataFrame) -> DataFrame:
        return prepared.withColumns({**self.values(), "email_valid": self.accepts()})


ORDERS = OrderRules()
CUSTOMERS = CustomerRules()


class RuleSet(NamedTuple):
    """Order and customer cleaning rules, for jobs that process both sources."""

    orders: OrderRules = ORDERS
    customers: CustomerRules = CUSTOMERS

    @classmethod
    def from_file(cls, path: Path) -> Self:
        """Return the default rules extended with the ``[orders]`` and ``[customers]`` sections of a TOML file."""
        sections = tomllib.loads(path.read_text(encoding="utf-8"))
        for name, section in sections.items():
            if name not in cls._fields or not isinstance(section, dict):
                raise ValueError(
                    f"{path} may hold only the sections [orders] and [customers], not {name!r}"
                )
        return cls(
            *[rules.extended(**sections.get(rules.source, {})) for rules in cls()]
        )
