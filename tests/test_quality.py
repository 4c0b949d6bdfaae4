"""Quality reports: missing values, required fields, late rows, polygon summaries."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from floodecon.plans import quality


def test_missing_counts(spark):
    cells = [(2.0, 10.0, "r1"), (float("nan"), None, "r1"), (50.0, 0.0, "")]
    rows = quality.missing_counts(spark.createDataFrame(cells, "return_period double, pop double, run string")).collect()
    assert [(r.column, r.n_missing, r.n_rows) for r in rows] == [("return_period", 1, 3), ("pop", 1, 3), ("run", 0, 3)]


def test_strict_null_audit_raises_on_the_stored_cells(spark, small):
    report = quality.null_audit(spark, small).collect()
    assert [r.column for r in report][:3] == ["source_file", "date", "dayN"]
    if any(r.n_missing for r in report):
        with pytest.raises(ValueError):
            quality.null_audit(spark, small, strict=True)


def test_contract_report(spark):
    point = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
    good = {
        "flood_cells": T.StructType([T.StructField(c, T.DoubleType()) for c in ("return_period", "lat", "long")]),
        "protection_shapes": T.StructType(
            [
                T.StructField("geometry", T.ArrayType(T.ArrayType(T.ArrayType(point)))),
                T.StructField("protection_level", T.DoubleType()),
            ]
        ),
    }
    assert all(r.present and r.type_ok for r in quality.contract_report(spark, good).collect())
    bad = dict(good, flood_cells=T.StructType([T.StructField("lat", T.StringType())]))
    rows = {(r.table, r.column): (r.present, r.type_ok) for r in quality.contract_report(spark, bad).collect()}
    assert rows[("flood_cells", "lat")] == (True, False)
    assert rows[("flood_cells", "long")] == (False, False)
