"""Data-quality reports on the inputs, each with a strict mode that raises after reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from floodecon.sources.floods import tag_runs
from floodecon.sources.tables import read_table

# Required fields of each input and the kind of type each must have.
REQUIRED_FIELDS = (
    ("flood_cells", "return_period", "numeric"),
    ("flood_cells", "lat", "numeric"),
    ("flood_cells", "long", "numeric"),
    ("protection_shapes", "geometry", "rings"),
    ("protection_shapes", "protection_level", "numeric"),
)
# A row is late when it lands more than this many seconds after its file's first row.
LATE_AFTER_S = 86_400


def missing_counts(df: DataFrame) -> DataFrame:
    """(column, n_missing, n_rows) per column in schema order; NaN counts as missing in float columns.

    One aggregation pass computes every count; the report is then unpivoted.
    """
    def missing(f: T.StructField):
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            return F.count_if(c.isNull() | F.isnan(c))
        return F.count_if(c.isNull())

    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"), *[missing(f).alias(f"_m{i}") for i, f in enumerate(fields)]
    )
    pairs = F.array(
        *[F.struct(F.lit(i).alias("pos"), F.lit(f.name).alias("column"), F.col(f"_m{i}").alias("n_missing")) for i, f in enumerate(fields)]
    )
    return counts.select(F.inline(pairs), F.col("_rows").alias("n_rows")).orderBy("pos").drop("pos")


def null_audit(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Missing values per column of the flood cells, NaN included."""
    report = missing_counts(read_table(spark, root, "flood_cells"))
    if strict:
        bad = report.where(F.col("n_missing") > 0).collect()
        if bad:
            raise ValueError(f"missing values in flood cells: {[(r.column, r.n_missing) for r in bad]}")
    return report


def _type_ok(dtype: T.DataType, kind: str) -> bool:
    if kind == "numeric":
        return isinstance(dtype, T.NumericType)
    # A geometry is a list of polygons of rings of (x, y) points, or one polygon's rings.
    def is_ring(t):
        return (
            isinstance(t, T.ArrayType)
            and isinstance(t.elementType, T.StructType)
            and {"x", "y"} <= set(t.elementType.fieldNames())
        )

    return isinstance(dtype, T.ArrayType) and (
        is_ring(dtype.elementType) or (isinstance(dtype.elementType, T.ArrayType) and is_ring(dtype.elementType.elementType))
    )


def contract_report(spark: SparkSession, schemas: dict[str, T.StructType], required=REQUIRED_FIELDS) -> DataFrame:
    rows = []
    for table, column, kind in required:
        fields = {f.name: f.dataType for f in schemas[table].fields}
        present = column in fields
        rows.append((table, column, present, present and _type_ok(fields[column], kind)))
    return spark.createDataFrame(rows, "table string, column string, present boolean, type_ok boolean")


def input_contract(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Whether the cell and protection inputs carry the required fields with usable types.

    Only the stored schemas are inspected (no data is read), as the files declare them.
    """
    stored = {t: spark.read.parquet(f"{root.rstrip('/')}/{t}.parquet").schema for t in ("flood_cells", "protection_shapes")}
    report = contract_report(spark, stored)
    if strict:
        bad = [r for r in report.collect() if not (r.present and r.type_ok)]
        if bad:
            raise ValueError(f"inputs lack required fields: {[(r.table, r.column) for r in bad]}")
    return report


def late_row_report(spark: SparkSession, root: str, late_after_s: int = LATE_AFTER_S) -> DataFrame:
    """Per exported file: rows, first landing, rows landing over a day later, and the largest delay."""
    cells = read_table(spark, root, "flood_cells").select("source_file", "ingested_at")
    first = cells.groupBy("source_file").agg(F.min("ingested_at").alias("first_landed"))
    delay = F.unix_micros("ingested_at") - F.unix_micros("first_landed")
    return (
        cells.join(first, "source_file")
        .groupBy("source_file", "first_landed")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(delay > F.lit(late_after_s * 1_000_000)).alias("late_rows"),
            F.max(delay).alias("_max_delay_us"),
        )
        .select(
            "source_file",
            "rows",
            "first_landed",
            "late_rows",
            F.floor(F.col("_max_delay_us") / 1_000_000).cast("long").alias("max_delay_s"),
        )
    )


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per climate run and period: rows, days, span, points, damage; untagged rows under a null run."""
    cells = tag_runs(read_table(spark, root, "flood_cells"))
    return cells.groupBy("model", "period").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("date").alias("days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.countDistinct("lon", "lat").alias("points"),
        F.sum("dmg").alias("dmg"),
        F.count_if(F.col("return_period").isNull()).alias("nan_return_periods"),
    )
