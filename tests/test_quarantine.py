import csv
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

from tallyhouse.quality.quarantine import cast_quarantine
from tallyhouse.sources.schemas import COLUMNS
from tests.compare import assert_same_rows
from tests.helpers import collect_as_dict
from tests.marketplace import write_exports

# Synthetic order item records, most deliberately malformed, mapped to their expected validation errors.
CSV_RECORD_CASES = {
    "o1,1,p,s,2017-05-15 10:00:00,12.505,-1": {},
    '"o,""2""\n","007",p,s,2020-02-29,"99999999.994",N/A': {},
    "o3": {},
    "": {},
    'o"4,NA,,,null,"",': {},
    'o5,4.0,p,s,2017-02-30,"12,50", 1': {
        "order_item_id": "4.0",
        "shipping_limit_date": "2017-02-30",
        "price": "12,50",
        "freight_value": " 1",
    },
    "o6,2147483648,p,s,2017-05-15 23:59:60,99999999.995,1": {
        "order_item_id": "2147483648",
        "shipping_limit_date": "2017-05-15 23:59:60",
        "price": "99999999.995",
    },
    "o7,x,p,s,,1,1,": {"record": "o7,x,p,s,,1,1,"},
    'o8,"1"x,p': {"record": 'o8,"1"x,p'},
    'o9,1,"p': {"record": 'o9,1,"p'},
}


def test_accepts_valid_records_and_quarantines_invalid_records(spark, tmp_path):
    rows = [
        (record_id, "order_items", text)
        for record_id, text in enumerate(CSV_RECORD_CASES)
    ]
    folder = write_exports(
        tmp_path / "in", {"csv_records": [*rows, (99, "order_reviews", "r,o,x")]}
    )
    errors_df = cast_quarantine(spark, folder, str(tmp_path / "out"))
    expected = [
        (record_id, *error)
        for record_id, errors in enumerate(CSV_RECORD_CASES.values())
        for error in errors.items()
    ]
    assert_same_rows(errors_df.collect(), expected)

    quarantined_df = spark.read.parquet(str(tmp_path / "out/quarantined"))
    assert collect_as_dict(quarantined_df, "record_id", "record_text") == {
        key: text for key, _, text in rows if CSV_RECORD_CASES[text]
    }
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out/accepted")).collect(),
        [
            (
                0,
                "o1",
                1,
                "p",
                "s",
                datetime(2017, 5, 15, 10),
                Decimal("12.51"),
                Decimal(-1),
            ),
            (
                1,
                'o,"2"\n',
                7,
                "p",
                "s",
                datetime(2020, 2, 29),
                Decimal("99999999.99"),
                None,
            ),
            (2, "o3", *[None] * 6),
            (3, *[None] * 7),
            (4, 'o"4', *[None] * 6),
        ],
    )


def is_valid_cell(column: str, cell: str) -> bool:
    if cell in ("", "NA", "N/A", "null"):
        return True
    if column == "order_item_id":
        return bool(re.fullmatch("-?[0-9]+", cell)) and -(2**31) <= int(cell) < 2**31
    if column in ("price", "freight_value"):
        is_number = re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", cell)
        return (
            bool(is_number)
            and abs(Decimal(cell) * 100).to_integral_value(ROUND_HALF_UP) < 10**10
        )
    if column == "shipping_limit_date":
        try:
            timestamp = datetime.fromisoformat(cell).replace(microsecond=0, tzinfo=None)
        except ValueError:
            return False
        return cell in (str(timestamp), str(timestamp.date()))
    return True


def find_invalid_cells(text: str) -> list[tuple[str, str]]:
    try:
        cells = next(csv.reader([text], strict=True))
    except csv.Error:
        return [("record", text)]
    if len(cells) > len(COLUMNS["order_items"]):
        return [("record", text)]
    return [
        (column, cell)
        for column, cell in zip(COLUMNS["order_items"], cells)
        if not is_valid_cell(column, cell)
    ]


def test_sample_validation_errors_match_python_reference(spark, data_root):
    folder = data_root / "sf0.1"
    records = pq.read_table(
        folder / "csv_records.parquet", filters=[("source_table", "=", "order_items")]
    ).to_pylist()
    expected = [
        (record["record_id"], *error)
        for record in records
        for error in find_invalid_cells(record["record_text"])
    ]
    assert expected
    assert_same_rows(cast_quarantine(spark, str(folder)).collect(), expected)
