"""A small adversarial dataset that is far dirtier and more skewed than real data.

All names, addresses, phone numbers and malformed lines are synthetic. Values are sampled from
short lists so that ties, duplicates, null keys and boundary values occur frequently.
"""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support import load_time
from tillhouse.schemas import (
    CUSTOMER_FIELDS,
    LINES_SCHEMA,
    LOAD_TIME,
    ORDER_FIELDS,
    bronze_schema,
)

SCHEMAS = {
    "landed_orders": bronze_schema(ORDER_FIELDS),
    "order_feed": bronze_schema(ORDER_FIELDS),
    "landed_customers": bronze_schema(CUSTOMER_FIELDS),
    "customer_feed": bronze_schema(CUSTOMER_FIELDS),
    "order_file_lines": LINES_SCHEMA,
    "customer_file_lines": LINES_SCHEMA,
}

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "\t",
    "N/A",
    "NULL",
    r"\N",
    '"',
    'a "b", c',
    "back\\",
    "#1",
    "two\nlines",
    "cr\r\nlf",
    "é𝒳★",
]
VALID_DATES = [
    "2023-03-01",
    "29/02/2024",
    "2024/03/01",
    "02-03-2024",
    "2024-07-04",
    "2024-07-05",
    "2024-09-30",
    "2024-10-01",
]
NONSTANDARD_DATES = [
    "2024-3-1",
    " 2024-03-01",
    "2024-03/01",
    "02/29/2024",
    "03-01-2024",
    "01.03.2024",
    "20240301",
]
EDGE_CASE_DATES = [
    *NONSTANDARD_DATES,
    "2023-02-29",
    "0000-01-01",
    "2025-01-01",
    "1999-12-31",
]
EDGE_CASE_EMAILS = ["P1@SHOP.EXAMPLE", "p@shop", "p2@shop.example\n", "é@x.test"]
EDGE_CASE_NUMBERS = [
    "NaN",
    "Infinity",
    "1d",
    "0x10",
    "1e2",
    "1.",
    ".5",
    "+3",
    "-0",
    " 2\t",
    "1_0",
    "١٢",
    "2147483648",
    "-1",
]

# Maps each field to (typical values, edge-case values).
ORDER_VALUES = {
    "order_date": (VALID_DATES, EDGE_CASE_DATES),
    "customer_id": (
        ["C0"] * 15 + [f"C{n}" for n in range(1, 60, 2)],
        [" C1", "c1", "C1\t", "C999"],
    ),
    "product_id": ([f"P{n}" for n in range(11)], ["p1", "P1 "]),
    "product_name": (["Kettle", "Soft Shirt"], ["KETTLE ", "x" * 5000]),
    "category": (
        ["Toys", " toys", "Fashion", "electronic"],
        ["Home and Living", "Fashion\t", "Décor", "Toys\xa0"],
    ),
    "quantity": (["1", "2"], [*EDGE_CASE_NUMBERS, "0", "007", "1.0"]),
    "unit_price": (
        ["10.00", "10.00", "12.345", "30.00", "30.01"],
        [*EDGE_CASE_NUMBERS, "$5", "0", "3.33", "99999999.995"],
    ),
    "discount": (
        [None, "0", "ten", "0.25"],
        [*EDGE_CASE_NUMBERS, "5%", "10%", "1 2.5 %", "Ten", "1"],
    ),
    "total_amount": (["10.00", "20.00", "10.01", "9.00"], EDGE_CASE_NUMBERS),
    "payment_method": (
        ["Card", "cash ", "Gift Card"],
        ["Bank Transfer", "WALLET", "other"],
    ),
    "store_location": (["Online", "Tarn, East"], [" online", "Öst"]),
    "order_status": (["Delivered", "Pending", "Returned"], [" delivered", "SHIPPED"]),
}
CUSTOMER_VALUES = {
    "customer_name": (
        ["Ana Bell", "ANA BELL", "Anna Bel", "Aña Bell", "Ana  Belle", "Jo Tarn", "Jo"],
        ["J", "𝒳o"],
    ),
    "email": ([f"p{n}@shop.example" for n in range(900)], EDGE_CASE_EMAILS),
    "phone": (
        [f"+999 555 {n:04d}" for n in range(900)],
        ["0000000000", "123456", "(999) 555-0001"],
    ),
    "gender": (["Male", " female "], ["M", "F", "Other"]),
    "date_of_birth": (
        ["29/02/2004", " 1994-03-02", "1904-03-01"],
        [*EDGE_CASE_DATES, "2024-08-01"],
    ),
    "city": (["Tarn", " TARN", "Öst"], ["öst"]),
    "state": (["West", "west", "North"], []),
    "registration_date": (VALID_DATES, EDGE_CASE_DATES),
    "loyalty_points": (["10", "1,200 pts"], [*EDGE_CASE_NUMBERS, "2147483647", "12.5"]),
    "status": (["Active", "active ", "Inactive"], ["Blocked", "unknown"]),
}
ORDER_IDS = (["O0"] * 200 + [f"O{n}" for n in range(400)], ["o1", "O1 "])
MALFORMED_LINES = [
    "",
    "   ",
    "\t",
    "END",
    'X1,"open, quote',
    'half",x',
    'X2, "a,b" ,5"',
    '"',
    'X3,"',
    ",",
    "#X4,y",
]
LOAD_HOURS = [0, 0.25, 5, 23.99, 24, 24.0001, 48, 100, 2000]


def write_adversarial_dataset(output_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)

    def sample_value(typical: list, edge_cases: list) -> str | None:
        return rng.choice(
            rng.choices(
                [typical, edge_cases or typical, EDGE_CASE_STRINGS, [None]],
                [82, 10, 5, 3],
            )[0]
        )

    def generate_row(field_values: dict) -> dict:
        record = {
            name: sample_value(*choices) for name, choices in field_values.items()
        }
        return {**record, LOAD_TIME: load_time(rng.choice(LOAD_HOURS))}

    def generate_rows(count: int, field_values: dict) -> list[dict]:
        records = [generate_row(field_values) for _ in range(count)]
        return records + rng.sample(records, count // 10)

    def build_customer_values(num_customers: int) -> dict:
        ids = ["C0"] * (num_customers // 2) + [f"C{n}" for n in range(num_customers)]
        return {"customer_id": (ids, [" C1 ", "c1", "C1\t"]), **CUSTOMER_VALUES}

    order_values = {"order_id": ORDER_IDS, **ORDER_VALUES}
    orders = generate_rows(900, order_values)
    customers = generate_rows(150, build_customer_values(40))
    tables = {
        "landed_orders": orders
        + [{**row, "order_id": f"{row['order_id']}-R"} for row in orders[:60]],
        "order_feed": generate_rows(300, order_values) + rng.sample(orders, 30),
        "landed_customers": customers,
        "customer_feed": generate_rows(120, build_customer_values(55))
        + rng.sample(customers, 10),
        "order_file_lines": _generate_file_lines(
            rng, generate_rows(200, order_values), ORDER_FIELDS
        ),
        "customer_file_lines": _generate_file_lines(
            rng, generate_rows(100, build_customer_values(40)), CUSTOMER_FIELDS
        ),
    }
    for table_rows in tables.values():
        rng.shuffle(table_rows)
    return _write(output_dir, tables)


def write_empty_dataset(output_dir: Path) -> str:
    return _write(output_dir, dict.fromkeys(SCHEMAS, []))


def _generate_file_lines(
    rng: random.Random, rows: list[dict], fields: tuple[str, ...]
) -> list[dict]:
    def format_csv_field(value: str | None) -> str:
        text = "".join(char for char in value or "" if char not in "\\\r\n")
        needs_quotes = "," in text or '"' in text or rng.random() < 0.1
        return '"' + text.replace('"', '\\"') + '"' if needs_quotes else text

    header = ",".join(fields)
    lines = [
        ",".join(format_csv_field(row[name]) for name in fields)
        + rng.choice([""] * 9 + [",more"])
        for row in rows
    ]
    lines += [header, *MALFORMED_LINES] * 2
    rng.shuffle(lines)
    parts = [lines[start::5] for start in range(5)]
    files = [
        [header, *parts[0]],
        ["", " ", header.upper().replace(",", ", "), *parts[1]],
        [header],
        ["", "  "],
        [",".join([fields[1], f'"{fields[0]}"', *fields[2:]]), *parts[2]],
        [header, *parts[0]],
        [f"{header},note,note,{fields[0]}", *parts[3]],
        [",".join(fields[:-1]), *parts[4]],
        [header, *reversed(parts[0])],
        [header],
        [header, *reversed(parts[0])],
        ["\t", header],
        [
            header,
            'X5,"cut, \\"here',
            'in two"' + ",1" * (len(fields) - 2),
            'X6,"cut',
            'short",1',
        ],
        [header],
        [
            header,
            'X7,"cut',
            "",
            'twice","and',
            "once, more",
            '"' + ",1" * (len(fields) - 3),
            'X8,"open',
            "X9,1",
        ],
    ]
    # Every other file has large gaps in its line numbers, so it is stored in many chunks.
    return [
        {
            "file_id": file_id * 3 - 4,
            "line_no": line_no * (300_000 if file_id % 2 else 1),
            "line_text": text,
        }
        for file_id, file_lines in enumerate(files)
        for line_no, text in enumerate(file_lines, 2)
    ]


def _write(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
