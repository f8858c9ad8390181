"""Strict CSV loading, on lines made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerline.sources.csv import read_csv_typed

LINES = [
    "name,price,day",
    '"NULL",10.50,2024-02-29',
    "NULL,NULL,NULL",
    '"",7,2024-01-01',
    '"a, ""NULL"", b",1.5000,2024-01-01',
    "over-precise,10.555,2024-01-01",
    "too large,123456.00,2024-01-01",
    "no such day,1.00,2023-02-29",
    "short,1.00",
    "long,1.00,2024-01-01,x",
]


def test_values_convert_exactly_or_the_line_is_set_aside(spark, tmp_path):
    path = tmp_path / "prices.csv"
    path.write_text("\r\n".join(LINES) + "\r\n")
    schema = spark.createDataFrame([], "name string, price decimal(6,2), day date").schema
    loaded = read_csv_typed(spark, str(path), schema)
    new_year = dt.date(2024, 1, 1)
    assert [tuple(r) for r in loaded.table.collect()] == [
        ("NULL", Decimal("10.50"), dt.date(2024, 2, 29)),
        (None, None, None),
        ("", Decimal("7.00"), new_year),
        ('a, "NULL", b', Decimal("1.50"), new_year),
    ]
    rejects = {r.line: r.reason for r in loaded.rejects.collect()}
    assert rejects == {line: "unconvertible value" for line in LINES[5:8]} | {line: "wrong field count" for line in LINES[8:]}


def test_a_file_without_its_header_is_refused(spark, tmp_path):
    path = tmp_path / "prices.csv"
    path.write_text("other,columns\n1,2\n")
    with pytest.raises(ValueError):
        read_csv_typed(spark, str(path), spark.createDataFrame([], "a string, b string").schema)


def test_fields_with_line_breaks_load_from_any_split(spark, tmp_path):
    # Made-up notes: some span lines, hold quotes or commas, or look like a record of their own.
    notes = ['one', 'two\nlines', 'a "quoted"\r\nword', '\n\n', '3,"x"\n4,y', "", "NULL", None] * 40
    schema = spark.createDataFrame([], "id int, note string, last string").schema
    quoted = lambda n: "NULL" if n is None else '"' + n.replace('"', '""') + '"'
    for end in ("\n", "\r\n"):
        path = tmp_path / f"notes{len(end)}.csv"
        path.write_text("id,note,last" + end + "".join(f"{i},{quoted(n)},z{end}" for i, n in enumerate(notes)), newline="")
        before = spark.conf.get("spark.sql.files.maxPartitionBytes")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
        try:
            found = read_csv_typed(spark, str(path), schema)
            rows, rejects = found.table.collect(), found.rejects.collect()
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        assert rejects == []
        assert sorted(map(tuple, rows)) == [(i, n, "z") for i, n in enumerate(notes)]
