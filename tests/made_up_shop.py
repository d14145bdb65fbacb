"""Small synthetic shop dataset for tests, with far more dirty data than a real one and some deliberately corrupted text."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starloom.sources.shop import POSITION_COLUMN, SCHEMAS, SHOP_TABLES
from tests.helpers import INF, NAN

Tables = dict[str, list[dict]]

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}

EDGE_CASE_KEYS = ["", " ", "K1", "k1 ", "é", "e\u0301", "\uffee", "😀", "NULL"]
PRODUCT_IDS = [f"p{n}" for n in range(14)] + EDGE_CASE_KEYS
ORDER_IDS = [f"o{n}" for n in range(40)] + EDGE_CASE_KEYS
CUSTOMER_IDS = [f"a{n}" for n in range(45)] + EDGE_CASE_KEYS
CUSTOMER_UNIQUE_IDS = [f"u{n}" for n in range(30)] + EDGE_CASE_KEYS
AMOUNTS = [
    19.9,
    19.9,
    5.0,
    120.75,
    0.0,
    -3.5,
    1.005,
    2.675,
    -0.125,
    1e-4,
    12345678901234.5,
    None,
    NAN,
]
MEASURES = [1.0, 2.9, -2.9, 0.0, 40.5, 1200.0, 2147483647.9, -2147483648.9, None, NAN]
TIMESTAMPS = [
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 11, 5, 1, 30),
    datetime(2023, 12, 31, 23, 59, 59, 999999),
    datetime(2024, 1, 1),
    datetime(2024, 1, 8),
    datetime(2024, 1, 8, 0, 0, 0, 500000),
    datetime(2024, 2, 29, 12),
    datetime(2024, 3, 1, 8, 15),
    datetime(2021, 1, 1, 6),
]
EDGE_CASE_TIMESTAMP_STRINGS = [
    "2023-02-29 10:15:00",
    "2024-05-06 25:10:00",
    "2024-05-06 24:00:00",
    "2024-05-06 10:00:60",
    " 2024-05-06 10:00:00",
    "2024-05-06 10:00:00\n",
    "2024-05-06T10:00:00",
    "2024-5-6 10:00:00",
    "0000-01-01 00:00:00",
    "",
    None,
]
VALID_TIMESTAMP_STRINGS = [
    "2023-03-12 02:30:00",
    "2024-02-29 23:59:59",
    "1582-10-10 00:00:00",
    "9999-12-30 23:59:59",
]
COMMENTS = [
    None,
    "fine",
    'a "b", c',
    "two\nlines",
    'three\n"\nlines',
    "back\\",
    "\r\n",
    " spaced ",
    "na",
    "\n\n",
    "😀" * 3000,
]


def _parse_schema_columns(table: str) -> list[list[str]]:
    return [column.split() for column in SCHEMAS[table].split(",")]


def make_edge_case_tables(seed: int = 0) -> Tables:
    """Generate all source tables. Where keys can repeat, one hot key accounts for about a third of the rows."""
    rng = random.Random(seed)

    def skew_keys(keys: list[str], hot_key: str) -> list:
        return [*keys, *[hot_key] * (len(keys) // 2), None, None, "unknown"]

    def generate_rows(
        count: int, unique_keys: dict | None = None, **choices: list
    ) -> list[dict]:
        positions = rng.sample(range(-100, 2**40), count)
        return [
            {POSITION_COLUMN: position}
            | {name: rng.choice(options) for name, options in choices.items()}
            | {name: keys[index] for name, keys in (unique_keys or {}).items()}
            for index, position in enumerate(positions)
        ]

    product_choices = {
        name: MEASURES if dtype == "double" else [None, 0, 3, 40]
        for name, dtype in _parse_schema_columns("shop_products")[3:]
    }
    product_choices["product_category_name"] = [
        "toys",
        "toys",
        "Toys",
        "",
        "books",
        None,
    ]
    statuses = ["delivered", "delivered", "Delivered ", "", "😀" * 50]
    batch_choices = {
        "customer_id": [*CUSTOMER_IDS, None],
        "order_status": statuses,
        "order_purchase_timestamp": VALID_TIMESTAMP_STRINGS,
    }
    dirty_batch_choices = batch_choices | {
        "order_status": [*statuses, None, "x" * 51],
        "order_purchase_timestamp": EDGE_CASE_TIMESTAMP_STRINGS
        + VALID_TIMESTAMP_STRINGS * 3,
    }
    tables = {
        "shop_products": generate_rows(
            len(PRODUCT_IDS), {"product_id": PRODUCT_IDS}, **product_choices
        ),
        "shop_customers": generate_rows(
            70,
            customer_id=skew_keys(CUSTOMER_IDS, "a1"),
            customer_unique_id=skew_keys(CUSTOMER_UNIQUE_IDS, "u1"),
            customer_zip_code_prefix=[1037, 1037, 1037, None],
            customer_city=["rio", "rio", "rio", "Rio ", None, "😀" * 50],
            customer_state=["RJ", "RJ", "RJ", None],
        ),
        "shop_orders": generate_rows(
            len(ORDER_IDS),
            {"order_id": ORDER_IDS},
            customer_id=[*skew_keys(CUSTOMER_IDS, "a2"), "a1", "a1", None],
            order_status=statuses,
            order_purchase_timestamp=TIMESTAMPS,
            order_delivered_timestamp=[
                None,
                *(timestamp + timedelta(hours=20) for timestamp in TIMESTAMPS),
            ],
        ),
        "shop_order_items": generate_rows(
            150,
            order_id=skew_keys(ORDER_IDS, "o1"),
            product_id=skew_keys(PRODUCT_IDS, "p1"),
            price=AMOUNTS,
            freight_value=AMOUNTS,
        ),
        "shop_order_payments": generate_rows(
            100,
            order_id=[*skew_keys(ORDER_IDS, "o2"), "o1"],
            payment_type=["card", "card", "Card", "voucher", ""],
            payment_installments=[None, 0, 1, 12, -1],
            payment_value=AMOUNTS,
        ),
        "shop_order_reviews": generate_rows(
            60,
            order_id=skew_keys(ORDER_IDS, "o3"),
            review_score=[None, 0, 1, 2, 4, 5, 5, 10],
            review_comment=COMMENTS,
        ),
        "product_updates": generate_rows(
            50,
            product_id=[*skew_keys(PRODUCT_IDS, "p2"), "n1", "n2"],
            **product_choices | {"product_weight_g": [*MEASURES, 3e12]},
        ),
        "order_batches": generate_rows(
            20,
            {"order_id": [*ORDER_IDS[:15], "n1", "n2", "n3", "n4", "n5"]},
            batch_no=[1, 4],
            **batch_choices,
        )
        + generate_rows(
            70,
            batch_no=[2, 3, 2**33],
            order_id=[*skew_keys(ORDER_IDS, "o4"), "n1", "n6"],
            **dirty_batch_choices,
        ),
    }
    orphan_item = {
        "order_id": "o5",
        "product_id": "unknown",
        "price": INF,
        "freight_value": -INF,
    }
    tables["shop_order_items"].append({POSITION_COLUMN: 2**41, **orphan_item})
    return tables | _make_export_tables(tables, rng)


def make_empty_tables() -> Tables:
    """Return empty source tables with header-only export files."""
    tables = {name: [] for name in SCHEMAS}
    return tables | {
        "export_files": _make_export_tables(tables, random.Random(0))["export_files"]
    }


def _make_export_tables(tables: Tables, rng: random.Random) -> Tables:
    def format_csv_field(value) -> str:
        text = (
            rng.choice(["", "NA", "#N/A N/A", "null"]) if value is None else str(value)
        )
        needs_quotes = any(char in text for char in ',"\r\n')
        return (
            '"' + text.replace('"', '""') + '"'
            if needs_quotes or rng.random() < 0.1
            else text
        )

    files = {
        "store_notes.csv": (
            'id,"size, cm",big,none,day',
            ["007, 1.5e2 ,9223372036854775808,,2024-01-01", "-1,.5,1"],
        ),
        "store_returns.csv": ("order_id,reason", []),
        "old/store_notes.csv": (
            "a,b",
            ['1,"open', '1,2"', '"1"x,2', "1,2,", "1", "", "1\n2,3", '"1,2","""3"""'],
        ),
        "store_notes.CSV": ("a", ["1,2"]),
    }
    for table in SHOP_TABLES:
        columns = [
            name for name, _ in _parse_schema_columns(table) if name != POSITION_COLUMN
        ]
        rng.shuffle(columns)
        primary_key = {"shop_orders": "order_id", "shop_products": "product_id"}.get(
            table
        )
        exported_rows = [
            row
            for row in tables[table]
            if not primary_key or row[primary_key] not in ("", "NULL")
        ]
        records = [
            ",".join(format_csv_field(row[name]) for name in columns)
            for row in exported_rows
        ]
        files[f"store_{table.removeprefix('shop_')}_dataset.csv"] = (
            ",".join(columns),
            records,
        )
    file_records = [
        (name, text) for name, (_, records) in files.items() for text in records
    ] + [("unlisted.csv", '"')]
    return {
        "export_files": [
            {"file_name": name, "header_line": header}
            for name, (header, _) in files.items()
        ],
        "export_records": [
            {POSITION_COLUMN: position, "file_name": name, "record_text": text}
            for position, (name, text) in zip(
                rng.sample(range(2**40), len(file_records)), file_records
            )
        ],
    }


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    """Write rows as one Parquet file with the schema of the source table ``name``."""
    schema = pa.schema(
        [(column, ARROW_TYPES[dtype]) for column, dtype in _parse_schema_columns(name)]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(folder: Path, tables: Tables) -> str:
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)
