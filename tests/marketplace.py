"""Synthetic marketplace test data with deliberate data quality issues."""

from __future__ import annotations

import csv
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.schemas import (
    COLUMNS,
    CSV_RECORDS,
    FEED_TABLE,
    ORDER_UPDATES,
    RAW_TABLES,
    SEED,
    text_schema,
)

Tables = dict[str, list[tuple]]

SCHEMAS = {
    **{table: text_schema(table) for table in COLUMNS},
    FEED_TABLE: ORDER_UPDATES,
    "csv_records": CSV_RECORDS,
}


def order(
    order_id,
    purchased="2017-05-15 10:00:00",
    status="delivered",
    *,
    customer="own",
    approved=None,
    handed_over=None,
    delivered=None,
    estimated=None,
):
    """Build an order row. The customer ID defaults to the order ID prefixed with ``c``."""
    customer_id = f"c{order_id}" if customer == "own" else customer
    return (
        order_id,
        customer_id,
        status,
        purchased,
        approved,
        handed_over,
        delivered,
        estimated,
    )


def item(
    order_id,
    number=1,
    price="10.00",
    freight="1.00",
    *,
    product="p1",
    seller="s1",
    limit=None,
):
    return order_id, str(number), product, seller, limit, price, freight


def payment(
    order_id, value="11.00", kind="credit_card", *, number="1", installments="1"
):
    return order_id, number, kind, installments, value


def review(
    review_id,
    order_id,
    score="5",
    created="2017-05-20",
    answered=None,
    *,
    title=None,
    message=None,
):
    return review_id, order_id, score, title, message, created, answered


def customer(
    customer_id, customer_unique_id, city="alto", *, zip_prefix="01000", state="AA"
):
    return customer_id, customer_unique_id, zip_prefix, city, state


def product(product_id, category="livros", weight="100"):
    return product_id, category, "10", "200", "1", weight, "20", "5", "15"


def seller(seller_id, state="BB", *, zip_prefix="02000", city="baixo"):
    return seller_id, zip_prefix, city, state


def update(update_id, order_row, day="2018-04-01"):
    return update_id, *order_row, day


def clean_tables() -> Tables:
    """Return three days of orders that pass every check. On day two, ``u1`` changes city under a lower customer ID."""
    return {
        "orders": [
            order(
                "o2",
                "2017-04-30 10:00:00",
                delivered="2017-05-09 12:00:00",
                estimated="2017-05-09",
            ),
            order("o3", "2017-04-30 18:30:00", "canceled"),
            order("o1", "2017-05-01 09:00:00"),
            order("o4", "2017-06-20 23:59:59", "shipped"),
            order("o5", ""),
        ],
        "order_items": [
            item("o2", 1, "100.00", "10.00"),
            item("o3", 1, "50.00", "5.00"),
            item("o1", 1, "30.00", "3.00"),
            item("o1", 2, "20.00", "2.00", product="p2"),
            item("o4", 1, "7.00", "0.70"),
            item("o5", 1, "1.00", "1.00"),
        ],
        "order_payments": [
            payment("o2", "110.00"),
            payment("o3", "55.00", "boleto"),
            payment("o1", "55.00"),
        ],
        "order_reviews": [review("r1", "o2", message='fine,\r\n"really"')],
        "customers": [
            customer("co2", "u1"),
            customer("co3", "u2"),
            customer("co1", "u1", "novo"),
            customer("co4", "u3"),
            customer("co5", "u4"),
        ],
        "products": [product("p1"), product("p2", "jogos")],
        "sellers": [seller("s1")],
        "geolocation": [("01000", "-23.5", "-46.6", "N/A", "AA")],
        SEED: [("livros", "books")],
    }


def edge_case_tables(seed: int = 7) -> Tables:
    """Generate small tables with nulls, ties, duplicates, orphaned foreign keys and unusual text.

    The data is skewed: hot keys account for about a third of the rows.
    """
    rng = Random(seed)

    def pick(*values):
        return rng.choice(values)

    def with_edge_cases(default, *edge_cases):
        return default if rng.random() < 0.85 else pick(*edge_cases)

    def skewed_key(prefix, count):
        return f"{prefix}{0 if rng.random() < 1 / 3 else rng.randrange(count)}"

    def random_timestamp(start, *hour_offsets):
        return with_edge_cases(
            str(start + timedelta(hours=pick(*hour_offsets))),
            None,
            "",
            str(start.date()),
        )

    def random_amount():
        return with_edge_cases(
            pick("10", "10.00", "12.5", "12.505", "99.99"),
            None,
            "0",
            "-3.005",
            "1250.00",
        )

    def with_duplicates(rows):
        rows = [
            *rows,
            *rng.sample(rows, len(rows) // 10),
            *[rows[0]] * (len(rows) // 3),
        ]
        return rng.sample(rows, len(rows))

    # Daylight saving time skips midnight on 2017-10-15 in the test session's time zone.
    days = [
        "2016-12-31",
        "2017-01-01",
        "2017-05-15",
        "2017-05-16",
        "2017-07-01",
        "2017-10-14",
        "2017-10-15",
    ]
    days += [
        "2017-12-31",
        "2018-01-01",
        "2018-02-27",
        "2018-03-10",
        "2018-03-28",
        "2018-03-31",
    ]
    states = ["AA", "aa", "BB", "BB ", None]
    zips = ["01000", "02000", "00300", "99999", None]
    texts = [
        None,
        "",
        " ",
        "N/A",
        'a, "b"',
        "one\ntwo\r\nthree",
        "back\\slash",
        "\u00e9",
        "e\u0301",
        "\U0001f600",
    ]

    def make_order(order_id, day):
        start = datetime.fromisoformat(day) + timedelta(
            seconds=pick(0, 1800, 43200, 86399)
        )
        return order(
            order_id,
            random_timestamp(start, 0),
            with_edge_cases(
                pick("delivered", "delivered", "shipped", "canceled"),
                None,
                "unavailable",
                "CANCELED",
                "lost",
            ),
            customer=with_edge_cases("own", None, "nobody", "co0"),
            approved=random_timestamp(start, -1, 0, 2),
            handed_over=random_timestamp(start, 1, 24, 50),
            delivered=random_timestamp(start, -30, 23, 24, 240, 312, 313, 500),
            estimated=random_timestamp(start, -48, 240),
        )

    def make_item(order_id, number):
        product_id = with_edge_cases(skewed_key("p", 25), None, "p?")
        seller_id = with_edge_cases(skewed_key("s", 8), None, "s?")
        ship_by = random_timestamp(datetime.fromisoformat(pick(*days)), 0, 24)
        return item(
            order_id,
            number,
            random_amount(),
            random_amount(),
            product=product_id,
            seller=seller_id,
            limit=ship_by,
        )

    def make_review():
        review_date = datetime.fromisoformat(pick(*days))
        score = with_edge_cases(pick(*"12345"), None, "0", "10")
        ids = with_edge_cases(f"r{rng.randrange(110)}", None), with_edge_cases(
            f"o{rng.randrange(150)}", None, "o?", "o0"
        )
        timestamps = random_timestamp(review_date, 0, 1440), random_timestamp(
            review_date, 5, 6
        )
        return review(
            *ids, score, *timestamps, title=pick(*texts), message=pick(*texts)
        )

    def make_payment():
        payment_type = with_edge_cases(
            pick("credit_card", "boleto", "voucher"), None, "Voucher"
        )
        kwargs = {
            "number": pick("1", "2", None),
            "installments": pick("1", "3", "0", None),
        }
        return payment(
            with_edge_cases(skewed_key("o", 150), None, "o?"),
            random_amount(),
            payment_type,
            **kwargs,
        )

    def make_customer(order_id):
        # The last two IDs sort in opposite orders by code point and by UTF-16 code unit.
        unique_id = with_edge_cases(
            skewed_key("u", 50), None, "U1", "\uff5e", "\U0001f600"
        )
        city = pick("alto", "alto", "Alto", None)
        return customer(
            f"c{order_id}",
            unique_id,
            city,
            zip_prefix=with_edge_cases(zips[0], *zips),
            state=with_edge_cases("AA", *states),
        )

    def make_geolocation():
        latitude = with_edge_cases(f"{rng.uniform(-30, -10):.1f}", "", None, "91", "0")
        longitude = with_edge_cases(f"{rng.uniform(-60, -40):.1f}", "", "-181", "180")
        return (
            pick(*zips[:3], None),
            latitude,
            longitude,
            pick("alto", "Alto", "", None),
            pick(*states),
        )

    def make_update(update_id):
        row = make_order(skewed_key("o", 150), pick(*days, "2018-04-02", "2018-04-06"))
        return update(update_id, row, f"2018-04-{rng.randint(1, 6):02}")

    order_ids = [f"o{i}" for i in range(150)]
    item_counts = {order_id: pick(0, 1, 1, 2, 3, 11) for order_id in order_ids} | {
        "o0": 200
    }
    categories = ["livros", "revistas", "jogos", "LIVROS", None]
    return {
        "orders": with_duplicates(
            [
                order("o0"),
                *(make_order(order_id, pick(*days)) for order_id in order_ids[1:130]),
            ]
        ),
        "order_items": with_duplicates(
            [
                make_item(key, i + 1)
                for key in order_ids
                for i in range(item_counts[key])
            ]
        ),
        "order_payments": with_duplicates([make_payment() for _ in range(200)]),
        "order_reviews": with_duplicates([make_review() for _ in range(160)]),
        "customers": with_duplicates(
            [make_customer(order_id) for order_id in order_ids]
        ),
        "products": [
            product(f"p{i}", pick(*categories), pick("100", "0", "", None))
            for i in range(27)
        ],
        "sellers": [
            seller(f"s{i}", pick(*states), zip_prefix=pick(*zips), city=pick(*texts))
            for i in range(10)
        ],
        "geolocation": with_duplicates([make_geolocation() for _ in range(90)]),
        SEED: [("livros", "books"), ("revistas", "books")],
        FEED_TABLE: with_duplicates(
            [make_update(update_id) for update_id in range(120)]
        ),
    }


def arrow_table(rows, schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def frame(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a DataFrame from ``rows``. ``schema`` is a source table name or a DDL string."""
    resolved_schema = SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(arrow_table(rows, resolved_schema), resolved_schema)


def write_exports(folder: Path, tables: Tables) -> str:
    """Write Parquet exports to ``folder``. Omitted tables are written with no rows."""
    folder.mkdir(parents=True, exist_ok=True)
    for table, schema in SCHEMAS.items():
        name = f"raw_{table}" if table in RAW_TABLES else table
        pq.write_table(
            arrow_table(tables.get(table, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def write_csv(folder: Path, tables: Tables) -> str:
    """Write CSV exports with headers to ``folder``. Omitted tables are written with no data rows."""
    folder.mkdir(parents=True, exist_ok=True)
    for table, columns in COLUMNS.items():
        with open(folder / f"{table}.csv", "w", newline="", encoding="utf-8") as file:
            csv.writer(file).writerows([columns, *tables.get(table, [])])
    return str(folder)
