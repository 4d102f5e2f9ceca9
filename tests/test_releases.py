"""The growing warehouse: equal to a full build after every delivery, never mixed, safe to stop."""

import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from meterlake.plans import jobs, releases, reports
from meterlake.plans.releases import current_release, open_warehouse

INPUTS = ("yellow_trips", "green_trips", "taxi_zones", "zone_vertices", "weather_payloads", "holiday_payloads")


def content(df, *drop):
    return Counter(map(tuple, df.drop(*drop).collect()))


def assert_same(warehouse, full):
    assert content(warehouse.fact_trips, "trip_id") == content(full.fact_trips, "trip_id")
    ids = [r[0] for r in warehouse.fact_trips.select("trip_id").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))
    for name in releases.DIMENSIONS:
        assert content(warehouse.tables()[name]) == content(full.tables()[name]), name
    assert warehouse.fact_trips.columns == full.fact_trips.columns


def test_a_delivery_gives_what_a_full_build_gives(spark, small_dir, scratch):
    full = jobs.published_warehouse(spark, small_dir)
    report = jobs.extend_warehouse(spark, small_dir, destination=scratch).collect()
    warehouse = open_warehouse(spark, scratch)
    assert_same(warehouse, full)
    after = full.fact_trips.groupBy("taxi_type", F.year("trip_date"), F.month("trip_date")).count()
    assert {tuple(r)[:3] + (r["rows_after"],) for r in report} == set(map(tuple, after.collect()))
    assert all(r["rows_before"] == r["rows_after"] for r in report if r["month"] < 10)
    # Only the parts that the last month's file touches were written by the second run.
    runs = Counter(p["path"].split("/")[1] for p in current_release(spark, scratch)["fact"])
    assert len(runs) == 2 and min(runs.values()) <= 4
    assert reports.kpi_summary(warehouse, ["green"], [2025]).collect() == reports.kpi_summary(full, ["green"], [2025]).collect()


def test_the_same_months_again_change_nothing(spark, small_dir, scratch):
    first = jobs.extend_warehouse(spark, small_dir, [(2025, 3)], scratch).collect()
    fact = current_release(spark, scratch)["fact"]
    assert sorted(jobs.extend_warehouse(spark, small_dir, [(2025, 3)], scratch).collect()) == sorted(first)
    assert current_release(spark, scratch)["fact"] == fact


def test_a_stopped_run_leaves_the_old_warehouse(spark, small_dir, scratch, monkeypatch):
    jobs.extend_warehouse(spark, small_dir, [(2025, 2)], scratch)
    before = current_release(spark, scratch)

    def stop(*_):
        raise InterruptedError

    monkeypatch.setattr(releases, "publish_text", stop)
    with pytest.raises(InterruptedError):
        jobs.extend_warehouse(spark, small_dir, [(2025, 1)], scratch)
    assert current_release(spark, scratch) == before
    monkeypatch.undo()
    jobs.extend_warehouse(spark, small_dir, [(2025, 1)], scratch)
    assert_same(open_warehouse(spark, scratch), jobs.published_warehouse(spark, small_dir))


def test_a_corrected_file_replaces_its_rows_and_may_move_the_median(spark, small_dir, tmp_path):
    for name in INPUTS:
        shutil.copy(f"{small_dir}/{name}.parquet", f"{tmp_path}/{name}.parquet")
    root = f"{tmp_path}/releases"
    jobs.extend_warehouse(spark, str(tmp_path), destination=root)
    green = spark.read.parquet(f"{small_dir}/green_trips.parquet")
    june = F.col("source_file").contains("2025-06")
    # Made up for the test: June comes again without its long trips, but with 6 passengers in most rows.
    crowd = green.where(june & (F.col("trip_distance") < 3)).withColumn("passenger_count", F.lit(6.0))
    corrected = green.where(~june).unionByName(crowd)
    for _ in range(5):
        corrected = corrected.unionByName(crowd)
    (tmp_path / "green_trips.parquet").unlink()
    corrected.write.parquet(f"{tmp_path}/green_trips.parquet")
    jobs.extend_warehouse(spark, str(tmp_path), [(2025, 6)], root)
    assert_same(open_warehouse(spark, root), jobs.published_warehouse(spark, str(tmp_path)))


def test_no_delivery_is_an_error(spark, small_dir, scratch):
    with pytest.raises(FileNotFoundError):
        open_warehouse(spark, scratch)
    with pytest.raises(FileNotFoundError):
        releases.extend(spark, scratch, {}, [], None, None, None)
