"""Declared schemas of the stored input tables and of the long-form IO tables."""

from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
# A geometry is a list of polygons; each polygon a list of closed rings, outer ring first.
GEOMETRY = T.ArrayType(T.ArrayType(T.ArrayType(POINT)))

FLOOD_CELLS = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("dayN", T.IntegerType()),
        T.StructField("long", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("return_period", T.DoubleType()),
        T.StructField("dmg", T.DoubleType()),
        T.StructField("pop", T.DoubleType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

REGION_SHAPES = T.StructType(
    [
        T.StructField("polygon_id", T.LongType()),
        T.StructField("mrio", T.StringType()),
        T.StructField("mrio_region", T.StringType()),
        T.StructField("region_name", T.StringType()),
        T.StructField("geometry", GEOMETRY),
    ]
)

PROTECTION_SHAPES = T.StructType(
    [
        T.StructField("polygon_id", T.LongType()),
        T.StructField("protection_level", T.DoubleType()),
        T.StructField("basin_name", T.StringType()),
        T.StructField("geometry", GEOMETRY),
    ]
)

IO_SHEETS = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)

IO_EDITIONS = T.StructType(
    [
        T.StructField("basename", T.StringType()),
        T.StructField("mrio", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("monetary_factor", T.LongType()),
        T.StructField("notes", T.StringType()),
    ]
)

SECTOR_CONCORDANCE = T.StructType(
    [
        T.StructField("mapping", T.StringType()),
        T.StructField("original", T.StringType()),
        T.StructField("target_id", T.IntegerType()),
        T.StructField("target", T.StringType()),
    ]
)

REGION_CONCORDANCE = T.StructType(
    [
        T.StructField("mapping", T.StringType()),
        T.StructField("original", T.StringType()),
        T.StructField("target", T.StringType()),
    ]
)

CAPITAL_RATIOS = T.StructType(
    [T.StructField("sector", T.StringType()), T.StructField("capital_ratio", T.DoubleType())]
)

TABLES = {
    "flood_cells": FLOOD_CELLS,
    "region_shapes": REGION_SHAPES,
    "protection_shapes": PROTECTION_SHAPES,
    "io_sheets": IO_SHEETS,
    "io_editions": IO_EDITIONS,
    "sector_concordance": SECTOR_CONCORDANCE,
    "region_concordance": REGION_CONCORDANCE,
    "capital_ratios": CAPITAL_RATIOS,
}

IO_Z = "table_id string, src_region string, src_sector string, dst_region string, dst_sector string, value double"
IO_Y = "table_id string, src_region string, src_sector string, dst_region string, category string, value double"
IO_CATALOG = (
    "table_id string, basename string, year int, sectors_agg string, regions_agg string, mrio string, "
    "unit string, monetary_factor bigint, n_industries int"
)

# Distinct landed records as stored by the landing stream.
LANDED_RECORDS = (
    "model string, period string, source_file string, date date, lon double, lat double, return_period double, "
    "dmg double, pop double, ingested_at timestamp, year int, batch_id long"
)
