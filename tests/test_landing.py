"""The landing stream stopped, restarted and fed out of order."""

from __future__ import annotations

import datetime as dt

from floodecon import schemas
from floodecon.config import run_dir
from floodecon.streaming import landing


def _land(spark, folder, ingested, damages):
    """Write one made-up landing file."""
    day = dt.date(1990, 1, 2)
    values = {"source_file": "/landing/hazard/SSP3_r1/batch0001/df_flood_filtered.feather", "date": day, "dayN": 7306, "long": 1.0, "lat": 50.0, "return_period": 9.0, "pop": 1.0}
    rows = [tuple({**values, "dmg": dmg, "ingested_at": ingested}[f.name] for f in schemas.FLOOD_CELLS) for dmg in damages]
    spark.createDataFrame(rows, schemas.FLOOD_CELLS).coalesce(1).write.mode("append").parquet(folder)


def test_restarted_stream_keeps_the_earliest_copy(spark):
    folder, store, state = (run_dir(spark, name) for name in ("landing", "landed", "state"))
    late, early = dt.datetime(2021, 1, 9), dt.datetime(2021, 1, 3)
    _land(spark, folder, late, [5.0, 6.0])
    assert {r.ingested_at for r in landing.land_cells(spark, folder, store, state).collect()} == {late}
    _land(spark, folder, early, [5.0, 7.0])
    got = {r.dmg: r.ingested_at for r in landing.land_cells(spark, folder, store, state).collect()}
    assert got == {5.0: early, 6.0: late, 7.0: early}
    assert landing.land_cells(spark, folder, store, state).count() == 3


def test_small_files_share_a_batch(spark):
    folder, store, state = (run_dir(spark, name) for name in ("landing", "landed", "state"))
    for day in (3, 4, 5):
        _land(spark, folder, dt.datetime(2021, 1, day), [float(day)])
    assert landing.land_cells(spark, folder, store, state).count() == 3
    assert spark.read.parquet(f"{store}/records").select("batch_id").distinct().count() == 1
