"""Test that CSV files from other writers are read losslessly and in parallel, or rejected. All data is synthetic."""

import csv

import pandas as pd
import pytest

from tests.support import column, day
from tillcast.sources.csv_files import read_as_text
from tillcast.sources.tables import TableReader

SINGLE_LINE_TEXTS = [
    "a,b",
    ' "quoted" ',
    "back\\slash\\",
    "00501",
    "é😀",
    "#1",
    "note",
    '"',
]
MULTILINE_TEXTS = [
    "a\r\nb",
    "a\nb",
    "a\rb",
    "ends\r",
    "\r\n\r\n",
    '"\n"\n"',
    "note,id,text\n1,2,3",
    "long\n" * 2000,
]


@pytest.mark.parametrize("line_end", ["\r\n", "\n"])
@pytest.mark.parametrize(
    "texts",
    [SINGLE_LINE_TEXTS, SINGLE_LINE_TEXTS + MULTILINE_TEXTS],
    ids=["one_line", "several_lines"],
)
def test_text_is_preserved_across_file_splits(
    spark, tmp_path, as_if_large, texts, line_end
):
    rows = [
        (text, str(i), text)
        for i, text in enumerate(SINGLE_LINE_TEXTS * 30 + texts * 2)
    ]
    with open(tmp_path / "notes.csv", "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [("note", "id", "text"), *rows, ("", "-1", "")]
        )
    df = read_as_text(spark, f"{tmp_path}/notes.csv")
    assert df.columns == ["note", "id", "text"]
    assert sorted(df.collect(), key=lambda row: int(row.id)) == [
        (None, "-1", None),
        *rows,
    ]


def test_pandas_csv_with_float_formatted_integers_is_read_in_parallel(
    spark, tmp_path, as_if_large
):
    product_ids = [None, *range(4000, 4999)]
    items = {
        "order_id": range(1000),
        "product_id": product_ids,
        "quantity": 3.0,
        "unit_price": 0.1,
        "promo_id": "P,1",
    }
    pd.DataFrame(items).to_csv(tmp_path / "order_items.csv", index=False)
    assert "4664.0" in (tmp_path / "order_items.csv").read_text()

    df = TableReader(spark, tmp_path)["order_items"]
    assert df.rdd.getNumPartitions() > 5
    assert column(df, "product_id", "order_id") == product_ids
    assert df.select("quantity", "promo_id").distinct().collect() == [(3, "P,1")]


@pytest.mark.parametrize(
    ("line", "reason"),
    [
        ("1,1,1,2022-01-01,4.5,,2022-01-02", "Cannot read 4.5 as the int `rating`"),
        ("1,1,n/a,2022-01-01,4,,2022-01-02", "Cannot read n/a"),
        ("1,1,1,2022-02-30,4,,2022-01-02", "Cannot read 2022-02-30"),
        ("1,1,1,2022,4,,2022-01-02", "Cannot read 2022 as the date"),
        ("1,1,1,2022-01-01,4", "MALFORMED|FAILED_READ_FILE"),
        ('1,1,1,2022-01-01,4,"a\nb",2022-01-02,more', "MALFORMED"),
        ('1,1,1,2022-01-01,4,"open,2022-01-02', "never closed"),
    ],
)
def test_rejects_malformed_records(spark, tmp_path, line, reason):
    header = "review_id,shop_id,customer_id,review_date,rating,review_text,loaded_at"
    (tmp_path / "reviews.csv").write_text(f"{header}\n{line}\n")
    with pytest.raises(Exception, match=reason):
        TableReader(spark, tmp_path)["reviews"].collect()


def test_rejects_header_mismatch_in_multiline_csv(spark, tmp_path):
    (tmp_path / "zip_regions.csv").write_text('entry_no,region,zip\n1,"a\nb",00501\n')
    with pytest.raises(Exception, match="header of .* is not entry_no,zip,region"):
        TableReader(spark, tmp_path)["zip_regions"].collect()
