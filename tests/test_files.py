"""Zone lookup and coordinate files, the zone fallback, and payload flattening."""

import json

from meterlake.operators.warehouse import clean_weather, dim_location
from meterlake.sources.files import OPEN_PARTITIONS, read_zone_coords, scan_zone_lookup, write_table, write_zone_coords
from meterlake.sources.payloads import parse_holidays, parse_weather


def test_zone_lookup_csv_reads_na_as_null(spark, scratch):
    path = f"{scratch}/zones.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write("LocationID,Borough,Zone,service_zone\n1,North,Ärzte Platz ,Core Zone\n264,Unknown,N/A,N/A\n")
    rows = {r["location_id"]: r for r in dim_location(spark, scan_zone_lookup(spark, path)).collect()}
    assert rows[1]["zone_name"] == "Ärzte Platz "
    assert rows[264]["zone_name"] is None and rows[264]["service_zone"] is None


def test_zone_fallback_without_lookup(spark):
    rows = dim_location(spark).orderBy("location_id").collect()
    assert len(rows) == 263
    assert (rows[6]["location_id"], rows[6]["zone_name"], rows[6]["borough"]) == (7, "Zone 7", "Unknown")


def test_coordinates_csv_round_trip(spark, scratch):
    coords = spark.createDataFrame([(1, 40.123456789012345, -73.98765432109876), (2, 40.5, -74.0)], "location_id int, lat double, lon double")
    write_zone_coords(coords, f"{scratch}/coords")
    back = read_zone_coords(spark, f"{scratch}/coords")
    assert sorted(back.collect()) == sorted(coords.collect())


def test_weather_payload_nulls_and_repeats(spark):
    body = json.dumps(
        {
            "daily": {
                "time": ["2025-03-01", "2025-03-02"],
                "temperature_2m_mean": [None, 4.0],
                "temperature_2m_max": [5.0, 6.0],
                "temperature_2m_min": [1.0, 2.0],
                "precipitation_sum": [None, 1.1],
                "weathercode": [None, 71],
            }
        }
    )
    payloads = spark.createDataFrame([(1, body), (2, body)], "payload_id long, body string")
    raw = parse_weather(payloads)
    assert raw.count() == 4
    clean = {(r["payload_id"], str(r["date"])): r for r in clean_weather(raw).collect()}
    r = clean[(1, "2025-03-01")]
    assert (r["temp_mean_c"], r["precipitation_mm"], r["is_rainy"], r["is_snowy"]) == (4.0, 0.0, 0, 0)
    r = clean[(2, "2025-03-02")]
    assert (r["is_rainy"], r["is_snowy"]) == (1, 1)


def test_holiday_names_kept_exactly(spark):
    # Made-up holiday names for the test.
    body = json.dumps([{"date": "2025-03-15", "name": " Harbor Día "}, {"date": "2025-03-15", "name": " Harbor Día "}])
    rows = parse_holidays(spark.createDataFrame([(2025, body)], "request_year long, body string")).collect()
    assert [r["name"] for r in rows] == [" Harbor Día ", " Harbor Día "]
    assert {r["year"] for r in rows} == {2025}


def test_partitions_are_written_in_the_order_of_their_rows(spark, scratch):
    """One file per partition, with rows as they came, within and beyond the partitions a task holds open."""
    for parts in (3, 2 * OPEN_PARTITIONS):
        rows = spark.range(0, 4000, 1, 1).selectExpr("id", f"id % {parts} AS part")
        before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        write_table(rows, f"{scratch}/{parts}", partition_by=["part"])
        assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before
        found = spark.read.parquet(f"{scratch}/{parts}")
        assert found.count() == 4000 and found.where(f"id % {parts} = part").count() == 4000
        ids = [r["id"] for r in spark.read.parquet(f"{scratch}/{parts}/part=1").collect()]
        assert ids == sorted(ids)
