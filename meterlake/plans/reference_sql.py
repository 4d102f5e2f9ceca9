"""Reference SQL (DuckDB dialect) for the deterministic queries.

Each constant states, independently of the Spark plans, what one query
returns, over the raw tables registered as views under their own names
(``yellow_trips``, ``green_trips``, ``taxi_zones``, ``zone_vertices``,
``weather_payloads``, ``holiday_payloads``). The tests run them in DuckDB and
compare with the Spark result. Money is summed in integer cents and rounded
once, as the Spark plans do, so both sides are exact.
"""

from __future__ import annotations

# Shared building blocks: normalised trips, the rule tags, clean trips and the dimensions.
_TRIP_COLUMNS = """
    PULocationID::INTEGER AS PULocationID, DOLocationID::INTEGER AS DOLocationID,
    CASE WHEN trip_distance::VARCHAR IN ('nan', '-nan') THEN NULL ELSE trip_distance END AS trip_distance,
    CASE WHEN fare_amount::VARCHAR IN ('nan', '-nan') THEN NULL ELSE fare_amount END AS fare_amount,
    CASE WHEN tip_amount::VARCHAR IN ('nan', '-nan') THEN NULL ELSE tip_amount END AS tip_amount,
    CASE WHEN total_amount::VARCHAR IN ('nan', '-nan') THEN NULL ELSE total_amount END AS total_amount,
    payment_type::BIGINT AS payment_type,
    CAST(round_even(CASE WHEN passenger_count::VARCHAR IN ('nan', '-nan') THEN NULL ELSE passenger_count END, 0) AS INTEGER) AS passenger_count,
    source_file, struct_pack(PULocationID, DOLocationID, trip_distance, fare_amount, tip_amount, total_amount,
                             payment_type, passenger_count) AS delivered"""

BASE_CTES = f"""
raw_trips AS (
    SELECT 'yellow' AS taxi_type, tpep_pickup_datetime::TIMESTAMP AS pickup_datetime,
           tpep_dropoff_datetime::TIMESTAMP AS dropoff_datetime, {_TRIP_COLUMNS}
    FROM yellow_trips
    UNION ALL
    SELECT 'green' AS taxi_type, lpep_pickup_datetime::TIMESTAMP AS pickup_datetime,
           lpep_dropoff_datetime::TIMESTAMP AS dropoff_datetime, {_TRIP_COLUMNS}
    FROM green_trips
),
norm AS (
    SELECT *, CAST(pickup_datetime AS DATE) AS trip_date, hour(pickup_datetime)::INTEGER AS pickup_hour,
           dayofweek(pickup_datetime)::INTEGER AS day_of_week,
           date_diff('minute', pickup_datetime, dropoff_datetime)::BIGINT AS duration_minutes
    FROM raw_trips
),
pre AS (
    SELECT *, CASE
        WHEN NOT coalesce(dropoff_datetime > pickup_datetime, false) THEN 1
        WHEN NOT coalesce(pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00'
                          AND pickup_datetime < TIMESTAMP '2026-01-01 00:00:00', false) THEN 2
        WHEN NOT coalesce(fare_amount >= 3, false) THEN 3
        WHEN NOT coalesce(fare_amount <= 500, false) THEN 4
        WHEN NOT coalesce(total_amount > 0, false) THEN 5
        WHEN NOT coalesce(trip_distance > 0, false) THEN 6
        WHEN NOT coalesce(trip_distance <= 100, false) THEN 7
        WHEN NOT coalesce(PULocationID BETWEEN 1 AND 263 AND DOLocationID BETWEEN 1 AND 263, false) THEN 8
        ELSE 9 END AS pre_fail
    FROM norm
),
medians AS (
    SELECT taxi_type,
           coalesce(CAST(floor(median(passenger_count) FILTER (WHERE pre_fail = 9)) AS INTEGER), 1) AS passenger_median
    FROM pre GROUP BY taxi_type
),
tagged AS (
    SELECT p.*, m.passenger_median, coalesce(p.passenger_count, m.passenger_median) AS pc_imputed,
           CASE WHEN pre_fail < 9 THEN pre_fail
                WHEN NOT coalesce(coalesce(p.passenger_count, m.passenger_median) BETWEEN 1 AND 6, false) THEN 9
                WHEN NOT coalesce(duration_minutes BETWEEN 1 AND 480, false) THEN 10
                ELSE 11 END AS ff
    FROM pre p JOIN medians m USING (taxi_type)
),
clean AS (
    SELECT pickup_datetime, dropoff_datetime, PULocationID, DOLocationID, trip_distance, fare_amount,
           CASE WHEN tip_amount IS NULL OR tip_amount < 0 THEN 0.0 ELSE tip_amount END AS tip_amount,
           total_amount, payment_type::INTEGER AS payment_type, pc_imputed::INTEGER AS passenger_count,
           trip_date, pickup_hour, day_of_week, duration_minutes, taxi_type
    FROM tagged WHERE ff = 11
),
fact AS (
    SELECT trip_date, pickup_hour, day_of_week, PULocationID, DOLocationID, taxi_type, fare_amount, tip_amount,
           total_amount, trip_distance, duration_minutes::DOUBLE AS duration_minutes,
           payment_type::VARCHAR AS payment_type, passenger_count,
           CAST(round(total_amount * 100) AS BIGINT) AS rev_c, CAST(round(fare_amount * 100) AS BIGINT) AS fare_c,
           CAST(round(tip_amount * 100) AS BIGINT) AS tip_c, CAST(round(trip_distance * 10000) AS BIGINT) AS dist_u
    FROM clean
),
weather_json AS (
    SELECT payload_id, from_json(body, '{{"daily":{{"time":["VARCHAR"],"temperature_2m_mean":["DOUBLE"],
        "temperature_2m_max":["DOUBLE"],"temperature_2m_min":["DOUBLE"],"precipitation_sum":["DOUBLE"],
        "weathercode":["INTEGER"]}}}}') AS j
    FROM weather_payloads
),
weather_raw AS (
    SELECT payload_id, CAST(unnest(j.daily.time) AS DATE) AS date, unnest(j.daily.temperature_2m_mean) AS temp_mean_c,
           unnest(j.daily.temperature_2m_max) AS temp_max_c, unnest(j.daily.temperature_2m_min) AS temp_min_c,
           unnest(j.daily.precipitation_sum) AS precipitation_mm, unnest(j.daily.weathercode) AS weathercode
    FROM weather_json
),
weather_clean AS (
    SELECT payload_id, date, coalesce(temp_mean_c, (SELECT median(temp_mean_c) FROM weather_raw)) AS temp_mean_c,
           temp_max_c, temp_min_c, coalesce(precipitation_mm, 0.0) AS precipitation_mm, weathercode,
           CASE WHEN coalesce(precipitation_mm, 0.0) > 1.0 THEN 1 ELSE 0 END AS is_rainy,
           CASE WHEN weathercode IN (71, 73, 75, 77, 85, 86) THEN 1 ELSE 0 END AS is_snowy
    FROM weather_raw
),
dim_weather AS (
    SELECT date, temp_mean_c, precipitation_mm AS precipitation, weathercode, is_rainy = 1 AS is_rainy,
           is_snowy = 1 AS is_snowy,
           CASE WHEN is_snowy = 1 THEN 'Snowy' WHEN is_rainy = 1 THEN 'Rainy'
                WHEN weathercode IN (1, 2, 3, 45, 48) THEN 'Cloudy' ELSE 'Clear' END AS weather_category
    FROM weather_clean
),
holiday_items AS (
    SELECT request_year, unnest(from_json(body, '[{{"date":"VARCHAR","name":"VARCHAR"}}]')) AS e FROM holiday_payloads
),
holidays AS (SELECT CAST(e.date AS DATE) AS date, e.name AS name, request_year::INTEGER AS year FROM holiday_items),
dim_time AS (
    SELECT d AS date, year(d)::INTEGER AS year, month(d)::INTEGER AS month, day(d)::INTEGER AS day,
           dayofweek(d)::INTEGER AS day_of_week, dayname(d) AS day_name, dayofweek(d) IN (0, 6) AS is_weekend,
           d IN (SELECT date FROM holidays WHERE date IS NOT NULL) AS is_holiday, NULL::INTEGER AS hour
    FROM (SELECT DISTINCT trip_date AS d FROM clean)
),
dim_location AS (
    SELECT LocationID::INTEGER AS location_id, nullif(Borough, 'N/A') AS borough, nullif(Zone, 'N/A') AS zone_name,
           nullif(service_zone, 'N/A') AS service_zone
    FROM taxi_zones
),
ring_edges AS (
    SELECT location_id, part, ring,
           first_value(lon) OVER w AS x0, first_value(lat) OVER w AS y0,
           lon - first_value(lon) OVER w AS ux, lat - first_value(lat) OVER w AS uy,
           lead(lon) OVER w - first_value(lon) OVER w AS vx, lead(lat) OVER w - first_value(lat) OVER w AS vy
    FROM zone_vertices
    WINDOW w AS (PARTITION BY location_id, part, ring ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
),
rings AS (
    SELECT location_id, part, ring, any_value(x0) AS x0, any_value(y0) AS y0, sum(ux * vy - vx * uy) AS a2,
           sum((ux + vx) * (ux * vy - vx * uy)) AS cx6, sum((uy + vy) * (ux * vy - vx * uy)) AS cy6
    FROM ring_edges WHERE vx IS NOT NULL GROUP BY ALL
),
zone_coords AS (
    SELECT location_id::INTEGER AS location_id,
           sum(s * abs(a2) / 2 * (y0 + cy6 / (3 * a2))) / sum(s * abs(a2) / 2) AS lat,
           sum(s * abs(a2) / 2 * (x0 + cx6 / (3 * a2))) / sum(s * abs(a2) / 2) AS lon
    FROM (SELECT *, CASE WHEN ring = 0 THEN 1.0 ELSE -1.0 END AS s FROM rings WHERE a2 <> 0)
    GROUP BY location_id
)
"""


def _q(select: str) -> str:
    return "WITH " + BASE_CTES + select


# Half-away rounding of integer ratios: round(100 num / den) on doubles is exact here,
# because a ratio of integers lies at least 1/(2 den) away from any .5 it is not equal to.
# (DuckDB's isnan() can be folded to false from Parquet statistics, so NaN is matched as text.)
def _avg(units_col: str, n: str, units: int) -> str:
    return f"round(sum({units_col}) * 100 / ({n} * {units})) / 100"


NORMALIZED_TRIPS_SQL = _q("""
SELECT pickup_datetime, dropoff_datetime, PULocationID, DOLocationID, trip_distance, fare_amount, tip_amount,
       total_amount, payment_type, passenger_count, trip_date, pickup_hour, day_of_week, duration_minutes, taxi_type
FROM norm
""")

CLEAN_TRIPS_SQL = _q("SELECT * FROM clean")

_STEPS = ", ".join(
    f"({i}, '{n}')"
    for i, n in enumerate(
        [
            "dropoff_after_pickup", "pickup_in_period", "fare_min", "fare_max", "total_positive",
            "distance_positive", "distance_max", "zones_in_range", "passengers_in_range", "duration_in_range",
        ],
        start=1,
    )
)

CLEANING_FUNNEL_SQL = _q(f"""
, steps(step, rule) AS (VALUES {_STEPS})
SELECT t.taxi_type, s.step::INTEGER AS step, s.rule,
       count(*) FILTER (WHERE ff >= s.step)::BIGINT AS rows_before,
       count(*) FILTER (WHERE ff > s.step)::BIGINT AS rows_after,
       (count(*) FILTER (WHERE ff >= s.step) - count(*) FILTER (WHERE ff > s.step))::BIGINT AS removed,
       CASE WHEN count(*) FILTER (WHERE ff >= s.step) = 0 THEN 0.0
            ELSE 100.0 * (count(*) FILTER (WHERE ff >= s.step) - count(*) FILTER (WHERE ff > s.step))
                 / count(*) FILTER (WHERE ff >= s.step) END AS pct_removed
FROM tagged t CROSS JOIN steps s GROUP BY t.taxi_type, s.step, s.rule
""")

CLEANING_FUNNEL_BY_FILE_SQL = _q(f"""
, steps(step, rule) AS (VALUES {_STEPS})
SELECT t.taxi_type, t.source_file, s.step::INTEGER AS step, s.rule,
       count(*) FILTER (WHERE ff >= s.step)::BIGINT AS rows_before,
       count(*) FILTER (WHERE ff > s.step)::BIGINT AS rows_after,
       (count(*) FILTER (WHERE ff >= s.step) - count(*) FILTER (WHERE ff > s.step))::BIGINT AS removed,
       CASE WHEN count(*) FILTER (WHERE ff >= s.step) = 0 THEN 0.0
            ELSE 100.0 * (count(*) FILTER (WHERE ff >= s.step) - count(*) FILTER (WHERE ff > s.step))
                 / count(*) FILTER (WHERE ff >= s.step) END AS pct_removed
FROM tagged t CROSS JOIN steps s GROUP BY t.taxi_type, t.source_file, s.step, s.rule
""")

CLEANING_TOTALS_SQL = _q("""
SELECT taxi_type, count(*)::BIGINT AS raw_rows, count(*) FILTER (WHERE passenger_count IS NULL)::BIGINT AS raw_null_passengers,
       count(*) FILTER (WHERE ff >= 6 AND tip_amount < 0)::BIGINT AS negative_tips,
       any_value(passenger_median)::INTEGER AS passenger_median,
       count(*) FILTER (WHERE ff >= 9 AND passenger_count IS NULL)::BIGINT AS imputed_rows,
       count(*) FILTER (WHERE ff = 11)::BIGINT AS kept_rows,
       (count(*) - count(*) FILTER (WHERE ff = 11))::BIGINT AS dropped_rows,
       100.0 * count(*) FILTER (WHERE ff = 11) / count(*) AS pct_kept
FROM tagged GROUP BY taxi_type
""")

VALIDATE_CLEAN_TRIPS_SQL = _q("""
, checks AS (
    SELECT taxi_type,
        count(*) FILTER (WHERE NOT coalesce(fare_amount >= 3, false)) AS fare_min,
        count(*) FILTER (WHERE NOT coalesce(fare_amount <= 500, false)) AS fare_max,
        count(*) FILTER (WHERE NOT coalesce(total_amount > 0, false)) AS total_positive,
        count(*) FILTER (WHERE NOT coalesce(tip_amount >= 0, false)) AS tip_non_negative,
        count(*) FILTER (WHERE NOT coalesce(trip_distance > 0, false)) AS distance_positive,
        count(*) FILTER (WHERE NOT coalesce(pickup_datetime >= TIMESTAMP '2025-01-01'
                                           AND pickup_datetime < TIMESTAMP '2026-01-01', false)) AS period,
        count(*) FILTER (WHERE NOT coalesce(duration_minutes BETWEEN 1 AND 480, false)) AS duration,
        count(*) FILTER (WHERE NOT coalesce(passenger_count BETWEEN 1 AND 6, false)) AS passengers
    FROM clean GROUP BY taxi_type
)
SELECT taxi_type, "check", violations::BIGINT AS violations, violations = 0 AS passed
FROM (UNPIVOT checks ON fare_min, fare_max, total_positive, tip_non_negative, distance_positive, period, duration, passengers
      INTO NAME "check" VALUE violations)
""")

TRIP_SUMMARY_SQL = _q("""
SELECT taxi_type, count(*)::BIGINT AS trips, min(trip_date) AS first_date, max(trip_date) AS last_date,
       min(fare_amount) AS fare_min, median(fare_amount)::DOUBLE AS fare_median, max(fare_amount) AS fare_max,
       min(duration_minutes)::BIGINT AS duration_min, median(duration_minutes)::DOUBLE AS duration_median,
       max(duration_minutes)::BIGINT AS duration_max
FROM clean GROUP BY taxi_type
""")

DIM_LOCATION_SQL = _q("SELECT * FROM dim_location")
DIM_WEATHER_SQL = _q("SELECT * FROM dim_weather")
DIM_TIME_SQL = _q("SELECT * FROM dim_time")

LAND_WEATHER_SQL = _q("SELECT * FROM weather_raw")
CLEAN_WEATHER_SQL = _q("SELECT * FROM weather_clean")
LOAD_HOLIDAYS_SQL = _q("SELECT * FROM holidays")
BUILD_ZONE_COORDS_SQL = _q("SELECT * FROM zone_coords")

AGG_REVENUE_DAILY_SQL = _q(f"""
SELECT f.trip_date, t.year, t.month, t.day_name, t.is_weekend, t.is_holiday, count(*)::BIGINT AS total_trips,
       sum(rev_c) / 100 AS total_revenue, {_avg('rev_c', 'count(rev_c)', 100)} AS avg_revenue_per_trip,
       sum(fare_c) / 100 AS total_fare, sum(tip_c) / 100 AS total_tip, {_avg('tip_c', 'count(tip_c)', 100)} AS avg_tip,
       count(*) FILTER (WHERE taxi_type = 'yellow')::BIGINT AS yellow_trips,
       sum(rev_c) FILTER (WHERE taxi_type = 'yellow') / 100 AS yellow_revenue,
       count(*) FILTER (WHERE taxi_type = 'green')::BIGINT AS green_trips,
       sum(rev_c) FILTER (WHERE taxi_type = 'green') / 100 AS green_revenue
FROM fact f JOIN dim_time t ON f.trip_date = t.date
GROUP BY f.trip_date, t.year, t.month, t.day_name, t.is_weekend, t.is_holiday ORDER BY f.trip_date
""")

AGG_REVENUE_BY_ZONE_SQL = _q(f"""
SELECT l.location_id, l.borough, l.zone_name, l.service_zone, count(*)::BIGINT AS total_trips,
       sum(rev_c) / 100 AS total_revenue, {_avg('rev_c', 'count(rev_c)', 100)} AS avg_revenue_per_trip,
       sum(fare_c) / 100 AS total_fare, sum(tip_c) / 100 AS total_tip,
       {_avg('dist_u', 'count(dist_u)', 10000)} AS avg_distance_miles,
       {_avg('duration_minutes', 'count(duration_minutes)', 1)} AS avg_duration_min,
       count(*) FILTER (WHERE taxi_type = 'yellow')::BIGINT AS yellow_trips,
       count(*) FILTER (WHERE taxi_type = 'green')::BIGINT AS green_trips,
       sum(rev_c) FILTER (WHERE taxi_type = 'yellow') / 100 AS yellow_revenue,
       sum(rev_c) FILTER (WHERE taxi_type = 'green') / 100 AS green_revenue
FROM fact f JOIN dim_location l ON f.PULocationID = l.location_id
GROUP BY ALL ORDER BY total_revenue DESC, location_id
""")

AGG_HEATMAP_HOUR_DAY_SQL = _q(f"""
SELECT f.pickup_hour, f.day_of_week, t.day_name, t.is_weekend, count(*)::BIGINT AS total_trips,
       sum(rev_c) / 100 AS total_revenue, {_avg('rev_c', 'count(rev_c)', 100)} AS avg_revenue_per_trip,
       {_avg('dist_u', 'count(dist_u)', 10000)} AS avg_distance_miles,
       {_avg('duration_minutes', 'count(duration_minutes)', 1)} AS avg_duration_min,
       count(*) FILTER (WHERE taxi_type = 'yellow')::BIGINT AS yellow_trips,
       count(*) FILTER (WHERE taxi_type = 'green')::BIGINT AS green_trips
FROM fact f JOIN dim_time t ON f.trip_date = t.date
GROUP BY f.pickup_hour, f.day_of_week, t.day_name, t.is_weekend ORDER BY f.day_of_week, f.pickup_hour
""")

AGG_WEATHER_VS_TRIPS_SQL = _q(f"""
SELECT w.date, w.weather_category, w.is_rainy, w.is_snowy, w.temp_mean_c, w.precipitation, w.weathercode,
       count(f.trip_date)::BIGINT AS total_trips, sum(rev_c) / 100 AS total_revenue,
       {_avg('rev_c', 'count(rev_c)', 100)} AS avg_revenue_per_trip,
       {_avg('dist_u', 'count(dist_u)', 10000)} AS avg_distance_miles,
       {_avg('duration_minutes', 'count(duration_minutes)', 1)} AS avg_duration_min,
       {_avg('passenger_count', 'count(passenger_count)', 1)} AS avg_passengers,
       {_avg('tip_c', 'count(tip_c)', 100)} AS avg_tip,
       count(*) FILTER (WHERE taxi_type = 'yellow')::BIGINT AS yellow_trips,
       count(*) FILTER (WHERE taxi_type = 'green')::BIGINT AS green_trips
FROM dim_weather w LEFT JOIN fact f ON w.date = f.trip_date
GROUP BY ALL ORDER BY w.date
""")

AGG_HOLIDAY_COMPARISON_SQL = _q(f"""
, typed AS (
    SELECT f.*, CASE WHEN t.is_holiday THEN 'Holiday' WHEN t.is_weekend THEN 'Weekend' ELSE 'Weekday' END AS day_type
    FROM fact f JOIN dim_time t ON f.trip_date = t.date
)
SELECT day_type, count(DISTINCT trip_date)::BIGINT AS total_days, count(*)::BIGINT AS total_trips,
       round(count(*) / count(DISTINCT trip_date))::DOUBLE AS avg_trips_per_day, sum(rev_c) / 100 AS total_revenue,
       {_avg('rev_c', 'count(rev_c)', 100)} AS avg_revenue_per_trip,
       {_avg('rev_c', 'count(DISTINCT trip_date)', 100)} AS avg_daily_revenue,
       {_avg('fare_c', 'count(fare_c)', 100)} AS avg_fare, {_avg('tip_c', 'count(tip_c)', 100)} AS avg_tip,
       {_avg('dist_u', 'count(dist_u)', 10000)} AS avg_distance_miles,
       {_avg('duration_minutes', 'count(duration_minutes)', 1)} AS avg_duration_min,
       {_avg('passenger_count', 'count(passenger_count)', 1)} AS avg_passengers,
       count(*) FILTER (WHERE taxi_type = 'yellow')::BIGINT AS yellow_trips,
       count(*) FILTER (WHERE taxi_type = 'green')::BIGINT AS green_trips,
       sum(rev_c) FILTER (WHERE taxi_type = 'yellow') / 100 AS yellow_revenue,
       sum(rev_c) FILTER (WHERE taxi_type = 'green') / 100 AS green_revenue
FROM typed GROUP BY day_type
ORDER BY CASE day_type WHEN 'Holiday' THEN 0 WHEN 'Weekend' THEN 1 ELSE 2 END
""")

KPI_SUMMARY_SQL = _q("""
SELECT count(*)::BIGINT AS total_trips, coalesce(sum(rev_c), 0) / 100 AS total_revenue,
       coalesce(sum(tip_c), 0) / 100 AS total_tips,
       CASE WHEN count(*) > 0 THEN (sum(rev_c) / 100) / count(*) ELSE 0.0 END AS revenue_per_trip
FROM fact f JOIN dim_time t ON f.trip_date = t.date
""")

MARKET_SHARE_SQL = _q("""
, fleets(taxi_type, display_name, pos) AS (VALUES ('yellow', 'Yellow Cab', 0), ('green', 'Green Cab', 1)),
per_fleet AS (
    SELECT taxi_type, count(*) AS n, sum(rev_c) / 100 AS revenue
    FROM fact f JOIN dim_time t ON f.trip_date = t.date GROUP BY taxi_type
)
SELECT fl.taxi_type, fl.display_name, coalesce(p.n, 0)::BIGINT AS trips, p.revenue,
       CASE WHEN p.revenue IS NOT NULL AND sum(p.revenue) OVER () <> 0 THEN p.revenue / sum(p.revenue) OVER () END
           AS revenue_share
FROM fleets fl LEFT JOIN per_fleet p USING (taxi_type) ORDER BY fl.pos
""")

MONTHLY_REVENUE_SQL = _q("""
SELECT t.year, t.month, t.year || '-' || lpad(t.month::VARCHAR, 2, '0') AS period, coalesce(sum(rev_c), 0) / 100 AS revenue
FROM fact f JOIN dim_time t ON f.trip_date = t.date GROUP BY t.year, t.month ORDER BY t.year, t.month
""")

MONTHLY_TRIPS_SQL = _q("""
SELECT t.year, t.month, t.year || '-' || lpad(t.month::VARCHAR, 2, '0') AS period, count(*)::BIGINT AS total_trips,
       count(*) FILTER (WHERE taxi_type = 'yellow')::BIGINT AS yellow_trips,
       count(*) FILTER (WHERE taxi_type = 'green')::BIGINT AS green_trips
FROM fact f JOIN dim_time t ON f.trip_date = t.date GROUP BY t.year, t.month ORDER BY t.year, t.month
""")

BOROUGH_REVENUE_SQL = _q("""
SELECT l.borough, sum(rev_c) / 100 AS total_revenue
FROM fact f JOIN dim_location l ON f.PULocationID = l.location_id
GROUP BY l.borough ORDER BY total_revenue DESC, l.borough NULLS FIRST
""")

PICKUP_DENSITY_SQL = _q("""
SELECT c.location_id, count(*)::BIGINT AS total_trips, c.lat, c.lon, l.zone_name, l.borough
FROM fact f JOIN zone_coords c ON f.PULocationID = c.location_id
LEFT JOIN dim_location l ON c.location_id = l.location_id
GROUP BY c.location_id, c.lat, c.lon, l.zone_name, l.borough
""")

FLEET_COMPARISON_SQL = _q(f"""
SELECT taxi_type, CASE taxi_type WHEN 'yellow' THEN 'Yellow Cab' ELSE 'Green Cab' END AS display_name,
       {_avg('rev_c', 'count(rev_c)', 100)} AS avg_revenue_per_trip,
       {_avg('dist_u', 'count(dist_u)', 10000)} AS avg_distance
FROM fact GROUP BY taxi_type ORDER BY taxi_type
""")

HOUR_DAY_COUNTS_SQL = _q("""
SELECT day_of_week, pickup_hour, count(*)::BIGINT AS total_trips FROM fact GROUP BY ALL ORDER BY ALL
""")

HOUR_DAY_PIVOT_SQL = _q(
    """
, days(day_of_week, pos, day_name) AS (VALUES (1, 0, 'Monday'), (2, 1, 'Tuesday'), (3, 2, 'Wednesday'),
    (4, 3, 'Thursday'), (5, 4, 'Friday'), (6, 5, 'Saturday'), (0, 6, 'Sunday')),
counts AS (SELECT day_of_week, pickup_hour, count(*) AS n FROM fact GROUP BY ALL)
SELECT d.day_of_week, d.day_name, """
    + ", ".join(f"max(c.n) FILTER (WHERE c.pickup_hour = {h})::BIGINT AS hour_{h}" for h in range(24))
    + """
FROM days d LEFT JOIN counts c ON d.day_of_week = c.day_of_week
GROUP BY d.day_of_week, d.day_name, d.pos ORDER BY d.pos
"""
)

TEMPERATURE_DEMAND_SQL = _q("""
SELECT w.temp_mean_c, w.weather_category, count(*)::BIGINT AS total_trips
FROM fact f JOIN dim_weather w ON f.trip_date = w.date GROUP BY ALL
""")

HOLIDAY_VOLUME_SQL = _q("""
SELECT t.is_holiday, count(*)::BIGINT AS total_trips FROM fact f JOIN dim_time t ON f.trip_date = t.date GROUP BY ALL
""")

FARE_STATS_SQL = _q("""
SELECT avg(total_amount) AS mean_fare, stddev_samp(total_amount) AS std_fare, min(total_amount) AS min_fare,
       max(total_amount) AS max_fare
FROM fact WHERE total_amount > 0
""")

ZONE_TRIP_PROFILE_SQL = _q("""
SELECT f.taxi_type, l.location_id, l.zone_name, l.borough, avg(f.trip_distance) AS avg_distance,
       avg(f.duration_minutes) AS avg_duration, c.lat, c.lon
FROM fact f JOIN dim_location l ON f.PULocationID = l.location_id JOIN zone_coords c ON c.location_id = l.location_id
WHERE f.trip_distance > 0 AND f.duration_minutes BETWEEN 1 AND 120
GROUP BY f.taxi_type, l.location_id, l.zone_name, l.borough, c.lat, c.lon
""")

TOP_ZONES_BY_REVENUE_SQL = _q("""
SELECT l.zone_name, l.borough, sum(rev_c) / 100 AS total_revenue, count(*)::BIGINT AS total_trips
FROM fact f JOIN dim_location l ON f.PULocationID = l.location_id
GROUP BY l.zone_name, l.borough ORDER BY total_revenue DESC, l.zone_name NULLS FIRST, l.borough NULLS FIRST LIMIT 10
""")

TOP_ZONES_BY_DEMAND_SQL = _q("""
SELECT l.zone_name, l.borough, count(*)::BIGINT AS total_trips, avg(total_amount) AS avg_revenue_per_trip,
       stddev_samp(total_amount) AS std_revenue_per_trip
FROM fact f JOIN dim_location l ON f.PULocationID = l.location_id
GROUP BY l.zone_name, l.borough ORDER BY total_trips DESC, l.zone_name NULLS FIRST, l.borough NULLS FIRST LIMIT 5
""")

JOIN_COVERAGE_SQL = _q("""
SELECT 'dim_location' AS dimension, (SELECT count(*) FROM fact)::BIGINT AS fact_rows,
       (SELECT count(*) FROM fact f JOIN dim_location d ON f.PULocationID = d.location_id)::BIGINT AS joined_rows,
       (SELECT count(*) FROM fact f WHERE f.PULocationID IN (SELECT location_id FROM dim_location))::BIGINT
           AS matched_fact_rows
UNION ALL
SELECT 'dim_time', (SELECT count(*) FROM fact),
       (SELECT count(*) FROM fact f JOIN dim_time d ON f.trip_date = d.date),
       (SELECT count(*) FROM fact f WHERE f.trip_date IN (SELECT date FROM dim_time))
UNION ALL
SELECT 'dim_weather', (SELECT count(*) FROM fact),
       (SELECT count(*) FROM fact f JOIN dim_weather d ON f.trip_date = d.date),
       (SELECT count(*) FROM fact f WHERE f.trip_date IN (SELECT date FROM dim_weather))
UNION ALL
SELECT 'dim_taxi_type', (SELECT count(*) FROM fact),
       (SELECT count(*) FROM fact f WHERE f.taxi_type IN ('yellow', 'green')),
       (SELECT count(*) FROM fact f WHERE f.taxi_type IN ('yellow', 'green'))
""")

STAR_TRIPS_COUNT_SQL = _q("""
SELECT count(*) AS n FROM fact f JOIN dim_time t ON f.trip_date = t.date
JOIN dim_location l ON f.PULocationID = l.location_id JOIN dim_weather w ON f.trip_date = w.date
""")

TRIP_CUBE_SQL = _q("""
SELECT taxi_type, trip_date, pickup_hour, PULocationID, count(*) AS total_trips, sum(rev_c) / 100.0::DOUBLE AS total_revenue,
       sum(fare_c) / 100.0::DOUBLE AS total_fare, sum(tip_c) / 100.0::DOUBLE AS total_tip,
       sum(dist_u) / 10000.0::DOUBLE AS total_distance, sum(duration_minutes)::BIGINT AS total_minutes,
       sum(passenger_count)::BIGINT AS total_passengers
FROM fact GROUP BY ALL
""")

QUARANTINE_TRIPS_SQL = _q("""
SELECT taxi_type, source_file, ff AS step,
       ['dropoff_after_pickup', 'pickup_in_period', 'fare_min', 'fare_max', 'total_positive', 'distance_positive',
        'distance_max', 'zones_in_range', 'passengers_in_range', 'duration_in_range'][ff] AS rule,
       pickup_datetime, dropoff_datetime, unnest(delivered)
FROM tagged WHERE ff < 11
""")

REPEATED_TRIPS_SQL = _q("""
SELECT taxi_type, pickup_datetime, dropoff_datetime, unnest(delivered), count(*) AS copies,
       count(DISTINCT source_file) AS files, any_value(ff = 11) AS is_kept,
       CASE WHEN any_value(ff = 11) THEN (count(*) - 1) * delivered.total_amount ELSE 0 END AS extra_revenue
FROM tagged GROUP BY taxi_type, pickup_datetime, dropoff_datetime, delivered HAVING count(*) > 1
""")

ZONE_HOUR_BALANCE_SQL = _q("""
, ends AS (
    SELECT PULocationID AS location_id, pickup_datetime AS moment, 1 AS pickup FROM clean
    UNION ALL SELECT DOLocationID, dropoff_datetime, 0 FROM clean
), hours AS (
    SELECT location_id, CAST(moment AS DATE) AS date, hour(moment)::INTEGER AS hour, sum(pickup)::BIGINT AS pickups,
           sum(1 - pickup)::BIGINT AS dropoffs FROM ends GROUP BY ALL
)
SELECT location_id, date, hour, zone_name, borough, pickups, dropoffs, dropoffs - pickups AS net,
       sum(dropoffs - pickups) OVER (PARTITION BY location_id, date ORDER BY hour)::BIGINT AS day_balance
FROM hours LEFT JOIN dim_location USING (location_id)
""")

EXTEND_WAREHOUSE_SQL = _q(r"""
, filed AS (SELECT *, regexp_extract(source_file, '\d{4}-\d{2}') AS file_month FROM tagged),
newest AS (SELECT max(file_month) AS newest FROM filed),
earlier AS (
    SELECT taxi_type, coalesce(floor(median(passenger_count) FILTER (WHERE pre_fail = 9)), 1) AS earlier_median
    FROM filed, newest WHERE file_month <> newest GROUP BY taxi_type
)
SELECT taxi_type, year(trip_date)::INTEGER AS year, month(trip_date)::INTEGER AS month,
       count(*) FILTER (WHERE file_month <> newest AND pre_fail = 9 AND duration_minutes BETWEEN 1 AND 480
                        AND coalesce(passenger_count, earlier_median) BETWEEN 1 AND 6) AS rows_before,
       count(*) FILTER (WHERE ff = 11) AS rows_after
FROM filed LEFT JOIN earlier USING (taxi_type), newest
GROUP BY ALL HAVING rows_before + rows_after > 0
""")

# The reference SQL of each query, by query name.
REFERENCE_SQL = {
    "normalized_trips": NORMALIZED_TRIPS_SQL,
    "clean_trips": CLEAN_TRIPS_SQL,
    "cleaning_funnel": CLEANING_FUNNEL_SQL,
    "cleaning_funnel_by_file": CLEANING_FUNNEL_BY_FILE_SQL,
    "cleaning_totals": CLEANING_TOTALS_SQL,
    "validate_clean_trips": VALIDATE_CLEAN_TRIPS_SQL,
    "trip_summary": TRIP_SUMMARY_SQL,
    "land_weather": LAND_WEATHER_SQL,
    "clean_weather": CLEAN_WEATHER_SQL,
    "load_holidays": LOAD_HOLIDAYS_SQL,
    "build_zone_coords": BUILD_ZONE_COORDS_SQL,
    "dim_location": DIM_LOCATION_SQL,
    "dim_weather": DIM_WEATHER_SQL,
    "dim_time": DIM_TIME_SQL,
    "agg_revenue_daily": AGG_REVENUE_DAILY_SQL,
    "agg_revenue_by_zone": AGG_REVENUE_BY_ZONE_SQL,
    "agg_heatmap_hour_day": AGG_HEATMAP_HOUR_DAY_SQL,
    "agg_weather_vs_trips": AGG_WEATHER_VS_TRIPS_SQL,
    "agg_holiday_comparison": AGG_HOLIDAY_COMPARISON_SQL,
    "kpi_summary": KPI_SUMMARY_SQL,
    "market_share": MARKET_SHARE_SQL,
    "monthly_revenue": MONTHLY_REVENUE_SQL,
    "monthly_trips": MONTHLY_TRIPS_SQL,
    "borough_revenue": BOROUGH_REVENUE_SQL,
    "pickup_density": PICKUP_DENSITY_SQL,
    "fleet_comparison": FLEET_COMPARISON_SQL,
    "hour_day_counts": HOUR_DAY_COUNTS_SQL,
    "hour_day_pivot": HOUR_DAY_PIVOT_SQL,
    "temperature_demand": TEMPERATURE_DEMAND_SQL,
    "holiday_volume": HOLIDAY_VOLUME_SQL,
    "fare_stats": FARE_STATS_SQL,
    "zone_trip_profile": ZONE_TRIP_PROFILE_SQL,
    "top_zones_by_revenue": TOP_ZONES_BY_REVENUE_SQL,
    "top_zones_by_demand": TOP_ZONES_BY_DEMAND_SQL,
    "join_coverage": JOIN_COVERAGE_SQL,
    "trip_cube": TRIP_CUBE_SQL,
    "quarantine_trips": QUARANTINE_TRIPS_SQL,
    "repeated_trips": REPEATED_TRIPS_SQL,
    "zone_hour_balance": ZONE_HOUR_BALANCE_SQL,
    "extend_warehouse": EXTEND_WAREHOUSE_SQL,
}
