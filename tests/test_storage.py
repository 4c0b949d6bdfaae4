"""Datasets with sidecars, and IO tables stored by partition."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from floodecon.config import run_dir
from floodecon.plans import economy
from floodecon.sources import datasets
from floodecon.sources.tables import read_if_written


def test_dataset_round_trip(spark):
    base = run_dir(spark, "test-datasets")
    cells = [(dt.date(1999, 2, 28), 4.5, dt.datetime(2021, 3, 1, 6)), (dt.date(2070, 12, 31), None, None)]
    df = spark.createDataFrame(cells, "date date, pop double, ingested_at timestamp")
    meta = datasets.write_dataset(df, f"{base}/small", "small")
    assert set(meta) == {"last_updated", "file", "engine_version", "format_version"}
    back, side = datasets.read_dataset(spark, f"{base}/small")
    assert sorted(back.collect()) == sorted(df.collect())
    assert side["file"] == "small"


def test_missing_sidecar_or_data_is_an_error(spark):
    base = run_dir(spark, "test-datasets")
    spark.createDataFrame([(1,)], "a int").write.parquet(f"{base}/bare")
    with pytest.raises(FileNotFoundError):
        datasets.read_dataset(spark, f"{base}/bare")
    with pytest.raises(FileNotFoundError):
        datasets.read_dataset(spark, f"{base}/absent")


SHEET = [  # a made-up table of two industries in each of two regions
    ["", "", "", "A", "A", "B", "B", "A", "B", "TOTAL"],
    ["region", "sector", "note", "farm", "shop", "farm", "shop", "households", "households", "total output"],
    ["A", "farm", "", "1", "2", "3", "4", "5", "6", "21"],
    ["A", "shop", "", "1", "", "1", "1", "5", "", "8"],
    ["B", "farm", "", "1", "1", "1", "1", "-9", "5", "0"],
    ["B", "shop", "", "1", "1", "1", "1", "5", "5", "14"],
    ["source", "made up", ""],
]


def _folder(spark, small, sheets):
    """A table folder with the given sheets, by table name, and the stored editions."""
    root = run_dir(spark, "test-sheets")
    rows = [(name, i, line) for name, lines in sheets.items() for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "table_name string, line_no int, cells array<string>").write.parquet(f"{root}/io_sheets.parquet")
    spark.read.parquet(f"{small}/io_editions.parquet").write.parquet(f"{root}/io_editions.parquet")
    return root


def test_only_missing_data_counts_as_none(spark, tmp_path):
    assert read_if_written(spark, f"{tmp_path}/absent") is None
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_bytes(b"no parquet file")
    with pytest.raises(Exception, match="part-0"):
        read_if_written(spark, f"{tmp_path}/broken")


def test_output_is_summed_within_each_line(spark, small):
    """Farm B sells 4 to industries; its demand of -9 and 5 is below 0 in all, so only the 5 counts."""
    name = spark.read.parquet(f"{small}/io_editions.parquet").first().basename
    rows = economy.gross_output(spark, _folder(spark, small, {f"{name}-2001": SHEET})).collect()
    assert {(r.region, r.sector): r.output for r in rows} == {("A", "farm"): 21.0, ("A", "shop"): 8.0, ("B", "farm"): 9.0, ("B", "shop"): 14.0}
