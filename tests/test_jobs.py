"""Batch jobs: landing idempotence and resume, trip ids, warehouse publishing, streaming restart."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from meterlake.operators.cleaning import clean_trips, normalize_trips, passenger_medians
from meterlake.operators.quality import cleaning_funnel
from meterlake.operators.warehouse import assign_trip_id
from meterlake.plans import jobs
from meterlake.plans.inputs import normalized_from
from meterlake.plans.pipeline import MissingInputError, Workspace, build_warehouse_job
from meterlake.sources.landing import MissingSourceError, file_inventory, land_trip_months
from meterlake.sources.raw import RawSource, raw_trips
from meterlake.streaming.trips import (
    land_stream,
    landed_counts,
    read_daily_revenue,
    read_stream_clean,
    run_daily_revenue,
    start_cleaning,
    start_landing,
)


def test_second_landing_writes_nothing(spark, small_dir, scratch):
    raw = raw_trips(spark, RawSource(small_dir), with_source=True)
    first = {(r["taxi_type"], r["month"]): r for r in land_trip_months(spark, raw, scratch).collect()}
    second = {(r["taxi_type"], r["month"]): r for r in land_trip_months(spark, raw, scratch).collect()}
    assert {r["status"] for r in first.values()} == {"landed"}
    assert {r["status"] for r in second.values()} == {"skipped"}
    assert {k: r["rows"] for k, r in first.items()} == {k: r["rows"] for k, r in second.items()}
    total = sum(r["rows"] for r in first.values())
    assert total == sum(df.count() for df in raw.values())


def test_resume_after_stop_has_no_gaps_or_doubles(spark, small_dir, scratch):
    raw = raw_trips(spark, RawSource(small_dir), with_source=True)
    land_trip_months(spark, raw, scratch, months=[(2025, m) for m in range(1, 5)])
    rest = land_trip_months(spark, raw, scratch).collect()
    assert sum(r["status"] == "skipped" for r in rest) == 8
    inv = file_inventory(spark, scratch).collect()
    assert len(inv) == 24
    assert sum(r["rows"] for r in inv) == sum(df.count() for df in raw.values())
    assert {r["n_columns"] for r in inv} == {10}


def test_wanted_month_without_rows_fails(spark, small_dir, scratch):
    raw = raw_trips(spark, RawSource(small_dir), with_source=True)
    with pytest.raises(MissingSourceError):
        land_trip_months(spark, raw, scratch, fleets=["green"], months=[(2025, 1), (2019, 1)])


def test_trip_ids_dense(spark):
    df = spark.range(1000).repartition(7).select((F.col("id") % 13).alias("v"))
    ids = [r[0] for r in assign_trip_id(df).select("trip_id").collect()]
    assert sorted(ids) == list(range(1, 1001))


def test_warehouse_reports_all_missing_inputs(spark, scratch):
    with pytest.raises(MissingInputError) as err:
        build_warehouse_job(spark, Workspace(scratch), None)
    msg = str(err.value)
    assert "yellow" in msg and "green" in msg and "weather" in msg and "holidays" in msg


def test_refresh_publishes_five_tables(spark, small_dir):
    rows = {r["table_name"]: r["row_count"] for r in jobs.refresh_warehouse(spark, small_dir).collect()}
    assert set(rows) == {"fact_trips", "dim_location", "dim_time", "dim_weather", "dim_taxi_type"}
    fact = jobs.build_warehouse(spark, small_dir)
    assert rows["fact_trips"] == fact.count()
    ids = fact.agg(F.min("trip_id"), F.max("trip_id"), F.count_distinct("trip_id")).collect()[0]
    assert tuple(ids) == (1, rows["fact_trips"], rows["fact_trips"])


def test_slice_prunes_partitions(spark, small_dir):
    plan = jobs.published_warehouse(spark, small_dir).slice(["green"], [2025])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "taxi_type" in plan and "trip_year" in plan


def arrive(df, staging, inbox):
    """Write ``df`` to ``staging`` and move its data files into ``inbox``, as a delivery would."""
    df.write.parquet(staging)
    for f in os.listdir(staging):
        if f.endswith(".parquet"):
            shutil.copy(os.path.join(staging, f), os.path.join(inbox, os.path.basename(staging) + "-" + f))


def test_stream_landing_survives_restart(spark, small_dir, scratch):
    src = os.path.join(scratch, "incoming")
    os.makedirs(src)
    batch = spark.read.parquet(f"{small_dir}/green_trips.parquet")
    months = sorted(r[0] for r in batch.select("source_file").distinct().collect())
    first, second = months[:6], months[6:]
    arrive(batch.filter(F.col("source_file").isin(first)), f"{scratch}/a", src)
    land_stream(spark, src, "green", f"{scratch}/landed", f"{scratch}/ck")
    arrive(batch.filter(F.col("source_file").isin(second)), f"{scratch}/b", src)
    land_stream(spark, src, "green", f"{scratch}/landed", f"{scratch}/ck")
    land_stream(spark, src, "green", f"{scratch}/landed", f"{scratch}/ck")
    counts = landed_counts(spark, f"{scratch}/landed", ["green"])
    assert counts.agg(F.sum("rows")).collect()[0][0] == batch.count()
    assert counts.count() == 12


def test_fleets_land_side_by_side_without_an_end(spark, small_dir, scratch):
    src = RawSource(small_dir)
    every = {"processingTime": "1 second"}
    running = [start_landing(spark, src.trips_path(f), f, f"{scratch}/landed", f"{scratch}/ck", every) for f in ("yellow", "green")]
    try:
        assert all(q.isActive for q in running)
        for q in running:
            q.processAllAvailable()
    finally:
        for q in running:
            q.stop()
    landed = {r["taxi_type"]: r["n"] for r in landed_counts(spark, f"{scratch}/landed").groupBy("taxi_type").agg(F.sum("rows").alias("n")).collect()}
    assert landed == {f: spark.read.parquet(src.trips_path(f)).count() for f in ("yellow", "green")}


def test_cleaning_does_not_depend_on_batches(spark, small_dir, scratch):
    raw = spark.read.parquet(f"{small_dir}/green_trips.parquet")
    raw.repartitionByRange(4, "passenger_count").write.parquet(f"{scratch}/in")
    median = passenger_medians(normalize_trips(raw, "green")).first()["passenger_median"]
    start_cleaning(spark, f"{scratch}/in", "green", f"{scratch}/out", f"{scratch}/ck", max_files=1, passengers=median).awaitTermination()
    assert len(os.listdir(f"{scratch}/out/green")) > 1
    got, want = read_stream_clean(spark, f"{scratch}/out", ["green"]), clean_trips({"green": raw})
    want = want.select(*got.columns)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_stream_daily_revenue_matches_batch(spark, small_dir, scratch):
    clean = jobs.clean_trips(spark, small_dir)
    paths = os.path.join(scratch, "clean")
    clean.write.parquet(paths)
    files = sorted(f for f in os.listdir(paths) if f.endswith(".parquet"))
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    half = len(files) // 2 or 1
    for f in files[:half]:
        shutil.copy(os.path.join(paths, f), inbox)
    run_daily_revenue(spark, [inbox], f"{scratch}/daily", f"{scratch}/ck")
    for f in files[half:]:
        shutil.copy(os.path.join(paths, f), inbox)
    run_daily_revenue(spark, [inbox], f"{scratch}/daily", f"{scratch}/ck")
    got = read_daily_revenue(spark, f"{scratch}/daily")
    want = clean.groupBy("trip_date", "taxi_type").agg(
        F.count(F.lit(1)).alias("trips"), (F.sum(F.round(F.col("total_amount") * 100).cast("long")) / 100).alias("revenue")
    )
    diff = got.select("trip_date", "taxi_type", "trips", "revenue").exceptAll(want.select("trip_date", "taxi_type", "trips", "revenue"))
    assert got.count() == want.count()
    assert diff.count() == 0


def test_cleaning_job_writes_its_funnel(spark, small_dir):
    ws = jobs.published_workspace(spark, small_dir)
    written = spark.read.parquet(ws.clean_funnel)
    computed = cleaning_funnel(normalized_from(spark, RawSource(small_dir)))
    assert written.count() == 20
    assert written.exceptAll(computed.select(*written.columns)).count() == 0
