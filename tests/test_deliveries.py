"""Deliveries as they come: late months, changed inputs, drifted column types, an absent fleet, repeated runs."""

import glob
import shutil

import pytest
from pyspark.sql import functions as F

from meterlake.operators.sampling import sample_n
from meterlake.plans import jobs
from meterlake.sources.landing import MissingSourceError
from meterlake.sources.raw import files_by_schema
from meterlake.streaming import trips as streams

INPUTS = ("yellow_trips", "green_trips", "taxi_zones", "zone_vertices", "weather_payloads", "holiday_payloads")


@pytest.fixture
def folder(small_dir, tmp_path):
    """A copy of the small inputs that a test may change."""
    for name in INPUTS:
        shutil.copy(f"{small_dir}/{name}.parquet", f"{tmp_path}/{name}.parquet")
        (tmp_path / f"{name}.parquet").chmod(0o644)
    return tmp_path


def replace(spark, folder, name, change):
    """Rewrite one input as a folder of Parquet files."""
    df = change(spark.read.parquet(f"{folder}/{name}.parquet"))
    df.write.parquet(f"{folder}/new_{name}")
    (folder / f"{name}.parquet").unlink()
    (folder / f"new_{name}").rename(folder / f"{name}.parquet")


def test_rows_of_every_delivered_month_are_cleaned(spark, folder):
    late = F.when(F.dayofmonth("tpep_pickup_datetime") == 31, "yellow_tripdata_2026-01.parquet").otherwise(F.col("source_file"))
    replace(spark, folder, "yellow_trips", lambda df: df.withColumn("source_file", late))
    funnel = {r["taxi_type"]: r["rows_after"] for r in jobs.cleaning_funnel(spark, str(folder)).where("step = 10").collect()}
    clean = {r["taxi_type"]: r["count"] for r in jobs.clean_trips(spark, str(folder)).groupBy("taxi_type").count().collect()}
    assert clean == funnel


def test_daily_stream_has_the_rows_of_every_delivered_month(spark, folder):
    late = F.when(F.dayofmonth("tpep_pickup_datetime") == 31, "yellow_tripdata_2026-01.parquet").otherwise(F.col("source_file"))
    replace(spark, folder, "yellow_trips", lambda df: df.withColumn("source_file", late))
    daily = streams.stream_daily_revenue(spark, str(folder)).groupBy("trip_date").agg(F.sum("trips").alias("total_trips"))
    view = jobs.agg_revenue_daily(spark, str(folder)).select("trip_date", "total_trips").where("total_trips > 0")
    assert sorted(daily.collect()) == sorted(view.collect())


def test_a_file_that_names_no_month_is_an_error(spark, folder):
    replace(spark, folder, "green_trips", lambda df: df.withColumn("source_file", F.lit("trips.parquet")))
    with pytest.raises(MissingSourceError):
        jobs.clean_trips(spark, str(folder))


def test_reports_follow_a_changed_input_and_keep_an_unchanged_one(spark, folder):
    first = jobs.kpi_summary(spark, str(folder)).first()
    published = jobs.published_workspace(spark, str(folder))
    assert jobs.published_workspace(spark, str(folder)) is published
    replace(spark, folder, "green_trips", lambda df: df.unionByName(df))
    second = jobs.kpi_summary(spark, str(folder)).first()
    assert second["total_trips"] > first["total_trips"]


def test_one_fleet_with_drifted_files_is_enough(spark, folder):
    rows = spark.read.parquet(f"{folder}/green_trips.parquet")
    want = {r["taxi_type"]: r["raw_rows"] for r in jobs.cleaning_totals(spark, str(folder)).collect()}
    (folder / "yellow_trips.parquet").unlink()
    whole = rows.where("passenger_count = floor(passenger_count) or passenger_count is null")
    whole.withColumn("passenger_count", F.col("passenger_count").cast("bigint")).where("PULocationID % 2 = 0").coalesce(1).write.parquet(f"{folder}/a")
    whole.where("PULocationID % 2 = 1").coalesce(1).write.parquet(f"{folder}/b")
    (folder / "green_trips.parquet").unlink()
    (folder / "green_trips.parquet").mkdir()
    for part in "ab":
        shutil.copy(glob.glob(f"{folder}/{part}/part-*.parquet")[0], f"{folder}/green_trips.parquet/{part}.parquet")
    totals = {r["taxi_type"]: r for r in jobs.cleaning_totals(spark, str(folder)).collect()}
    assert set(totals) == {"green"} and totals["green"]["raw_rows"] == want["green"]
    assert {r["taxi_type"] for r in jobs.cleaning_funnel(spark, str(folder)).collect()} == {"green"}
    assert jobs.clean_trips(spark, str(folder)).count() == totals["green"]["kept_rows"]


def test_landing_again_skips_and_a_stopped_refresh_ends_the_same(spark, folder):
    place = f"{folder}/workspace"
    some = jobs.land_trip_months(spark, str(folder), ["green"], [(2025, 1), (2025, 2)], place)
    assert {r["status"] for r in some.collect()} == {"landed"}
    rows = jobs.land_trip_months(spark, str(folder), destination=place).collect()
    assert sum(r["status"] == "skipped" for r in rows) == 2 and len(rows) == 24
    assert {r["status"] for r in jobs.land_trip_months(spark, str(folder), destination=place).collect()} == {"skipped"}
    assert jobs.refresh_warehouse(spark, str(folder), place).collect() == jobs.refresh_warehouse(spark, str(folder)).collect()


def test_identical_rows_are_drawn_independently(spark):
    pairs = spark.range(500).select(F.col("id").alias("x")).crossJoin(spark.range(2).select())
    drawn = sample_n(pairs, 100)
    assert drawn.columns == ["x"] and drawn.count() == 100
    assert drawn.distinct().count() > 80


def test_flows_and_key_sizes_add_up(spark, small_dir):
    flows = jobs.zone_flows(spark, small_dir)
    assert flows.agg(F.sum("total_trips")).first()[0] == jobs.kpi_summary(spark, small_dir).first()["total_trips"]
    shares = flows.groupBy("PULocationID").agg(F.sum("pickup_share").alias("s")).where("abs(s - 1) > 1e-9")
    assert shares.count() == 0
    skew = jobs.fleet_month_skew(spark, small_dir)
    raw = sum(spark.read.parquet(f"{small_dir}/{n}.parquet").count() for n in INPUTS[:2])
    assert skew.agg(F.sum("row_count"), F.round(F.sum("share"), 9)).first() == (raw, 1.0)


def test_clean_and_dropped_trips_are_all_trips(spark, small_dir):
    dropped = jobs.quarantine_trips(spark, small_dir)
    removed = {(r["taxi_type"], r["step"]): r["removed"] for r in jobs.cleaning_funnel(spark, small_dir).collect() if r["removed"]}
    assert {(r["taxi_type"], r["step"]): r["count"] for r in dropped.groupBy("taxi_type", "step").count().collect()} == removed
    assert dropped.count() + jobs.clean_trips(spark, small_dir).count() == jobs.read_trip_folders(spark, small_dir).count()


def test_a_record_in_two_files_is_repeated_once(spark, folder):
    # Made up for the test: one clean row comes twice more in another month's file, one row without a distance twice.
    def change(df):
        row = df.where("fare_amount BETWEEN 5 AND 50 AND trip_distance BETWEEN 1 AND 9 AND passenger_count = 1 AND total_amount > 5").limit(1)
        row = row.withColumns({"trip_distance": F.lit(1.25), "lpep_dropoff_datetime": F.col("lpep_pickup_datetime") + F.expr("INTERVAL 9 MINUTES"), "PULocationID": F.lit(7), "DOLocationID": F.lit(8)})
        late = row.withColumn("source_file", F.lit("green_tripdata_2025-12.parquet"))
        odd = row.withColumn("trip_distance", F.lit(float("nan")))
        first = row.withColumn("source_file", F.lit("green_tripdata_2025-01.parquet"))
        return df.where("false").unionByName(first).unionByName(late).unionByName(late).unionByName(odd).unionByName(odd)

    replace(spark, folder, "green_trips", change)
    rows = {r["is_kept"]: r for r in jobs.repeated_trips(spark, str(folder)).where("taxi_type = 'green'").collect()}
    assert (rows[True]["copies"], rows[True]["files"]) == (3, 2) and rows[True]["extra_revenue"] == 2 * rows[True]["total_amount"]
    assert (rows[False]["copies"], rows[False]["files"], rows[False]["extra_revenue"]) == (2, 1, 0)


def test_one_fleet_is_enough_for_streams_and_summaries(spark, folder):
    (folder / "yellow_trips.parquet").unlink()
    assert {r["taxi_type"] for r in streams.stream_land_trips(spark, str(folder)).collect()} == {"green"}
    assert streams.stream_clean_trips(spark, str(folder)).count() == jobs.clean_trips(spark, str(folder)).count() > 0
    names = [r["table_name"] for r in jobs.table_summary(spark, str(folder)).collect()]
    assert names[:3] == ["green_clean", "weather_clean", "holidays_clean"] and len(names) == 8


def test_files_are_grouped_by_their_column_types(spark, scratch):
    for i in range(12):
        spark.range(3).select(F.col("id").cast("int" if i % 3 else "long").alias("a")).coalesce(1).write.parquet(f"{scratch}/{i}")
    groups = files_by_schema(spark, scratch)
    assert sorted(map(len, groups)) == [4, 8]
    assert all(len({spark.read.parquet(f).schema.simpleString() for f in files}) == 1 for files in groups)
    assert files_by_schema(spark, f"{scratch}/none") == []


def test_hourly_balance_publishes_no_warehouse(spark, folder):
    hours = jobs.zone_hour_balance(spark, str(folder)).agg(F.sum("pickups")).first()[0]
    key = jobs._version(spark, str(folder))
    assert key not in jobs._PUBLISHED
    assert hours == jobs.kpi_summary(spark, str(folder)).first()["total_trips"]
    assert jobs._PUBLISHED[key] is jobs._CLEANED[key]


def test_dropped_trips_are_a_table_of_their_own(spark, folder):
    dropped = jobs.quarantine_trips(spark, str(folder))
    place = dropped.inputFiles()[0].rpartition("/")[0]
    assert "is_clean" not in place and spark.read.parquet(place).count() == dropped.count() > 0
