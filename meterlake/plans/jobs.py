"""Runnable entry points: each takes a Spark session and a raw folder and returns a DataFrame.

The raw folder holds the delivered inputs (see ``meterlake.sources.raw``).
Report entry points read the warehouse that the session published from the raw
folder, and publish it first if there is none or an input has changed; job entry
points (landing, cleaning, publishing) run the batch jobs into a
fresh workspace under the session's shared checkpoint folder and return what
they published, read back from storage.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.operators import quality
from meterlake.operators.deliveries import delivered_trips, parted_trips, tagged_deliveries
from meterlake.operators.deliveries import repeated_trips as _repeated_trips
from meterlake.operators.geo import zone_centroids
from meterlake.operators.joins import small_side
from meterlake.operators.joins import star_trips as _star
from meterlake.operators.warehouse import Warehouse
from meterlake.operators.warehouse import clean_weather as _clean_weather
from meterlake.operators.warehouse import dim_location as _dim_location
from meterlake.operators.warehouse import dim_weather as _dim_weather
from meterlake.operators.warehouse import latest_weather
from meterlake.plans import features as _features
from meterlake.plans import demand, releases, reports, views
from meterlake.plans.catalog import register_views, warn_empty
from meterlake.plans.inputs import normalized_from, raw_weather
from meterlake.plans.measures import CUBE_KEYS, total
from meterlake.plans.pipeline import (
    WAREHOUSE_TABLES,
    Workspace,
    build_warehouse_job,
    build_zone_coords as _build_zone_coords,
    clean_trips_job,
    clean_weather_job,
    read_clean_trips,
    land_delivered,
    land_trips,
    land_weather as _land_weather,
    load_holidays as _load_holidays,
)
from meterlake.plans.pipeline import published_warehouse as _published_tables
from meterlake.plans.features import DAILY_FEATURES, DAILY_LABEL, FARE_FEATURES, FARE_LABEL
from meterlake.plans.models import (
    CANDIDATES,
    Task,
    EmptySideError,
    TrainResult,
    checked,
    compared,
    fit_candidates,
    holdout_table,
    importance_table,
    sized,
    split,
)
from meterlake.plans.model_store import ModelStore
from meterlake.plans.models import regression_metrics as _regression_metrics
from meterlake.plans.models import select_best as _select_best
from meterlake.plans.scoring import price_summary as _summary
from meterlake.plans.scoring import scaled_zone_prices as _scaled
from meterlake.plans.scoring import full_scenario_grid, scenario_grid, standard_scenarios, with_scaled_price
from meterlake.plans.scoring import score_scenarios as _score_scenarios
from meterlake.plans.scoring import zone_prices as _price_zones
from meterlake.schemas import FLEETS, NORMALIZED_TRIPS
from meterlake.session import new_run_dir, shared_dir
from meterlake.sources.files import path_exists, write_table
from meterlake.sources.landing import delivered_months
from meterlake.sources.payloads import clean_holidays, parse_holidays
from meterlake.sources.landing import file_inventory as _file_inventory
from meterlake.sources.raw import RawSource, raw_trips

log = logging.getLogger(__name__)


# Workspace holding the clean trips of a raw folder in this session.
_CLEANED: dict[tuple, Workspace] = {}
# Those whose warehouse is published too.
_PUBLISHED: dict[tuple, Workspace] = {}
# The published tables as read back (file listings and schemas resolved once).
_LOADED: dict[tuple, tuple[Workspace, Warehouse]] = {}


def published_warehouse(spark: SparkSession, source_dir: str, refresh: bool = False) -> Warehouse:
    """The warehouse of ``source_dir`` as published by the refresh jobs, built once per session.

    The first call lands, cleans and models the raw folder into a workspace
    under the shared checkpoint folder; later calls (every report of the
    session) read the published tables, so a report scans only the fact
    columns and fleet/year partitions it needs instead of re-cleaning raw
    files. It is rebuilt when an input file changes, or with ``refresh=True``.
    """
    key = _version(spark, source_dir)
    ws = published_workspace(spark, source_dir, refresh)
    if refresh or key not in _LOADED or _LOADED[key][0] is not ws:
        _LOADED[key] = (ws, _published_tables(spark, ws))
    return _LOADED[key][1]


def published_workspace(spark: SparkSession, source_dir: str, refresh: bool = False) -> Workspace:
    """The workspace the session's refresh jobs published ``source_dir`` into (built on first use)."""
    key = _version(spark, source_dir)
    if refresh or key not in _PUBLISHED:
        ws = _cleaned_workspace(spark, source_dir, refresh)
        _model(spark, source_dir, ws)
        _PUBLISHED[key] = ws
    return _PUBLISHED[key]


def _cleaned_workspace(spark: SparkSession, source_dir: str, refresh: bool = False) -> Workspace:
    """A workspace with the landed and clean trips of ``source_dir``, which a warehouse may follow into."""
    key = _version(spark, source_dir)
    if refresh or key not in _CLEANED:
        ws = _workspace(spark, "warehouse")
        land_delivered(spark, raw_trips(spark, RawSource(source_dir), FLEETS, with_source=True), ws)
        clean_trips_job(spark, ws)
        _CLEANED[key] = ws
    return _CLEANED[key]


def _version(spark: SparkSession, source_dir: str) -> tuple:
    """The session, the raw folder and the present state of its files."""
    return spark.sparkContext.applicationId, source_dir, RawSource(source_dir).version(spark)


def _wh(spark: SparkSession, source_dir: str) -> Warehouse:
    return published_warehouse(spark, source_dir)


def _coords(spark: SparkSession, source_dir: str) -> DataFrame:
    return zone_centroids(RawSource(source_dir).table(spark, "zone_vertices"))


def _workspace(spark: SparkSession, job: str) -> Workspace:
    return Workspace(new_run_dir(spark, job))


# ---------------------------------------------------------------- cleaning and quality


def normalized_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both fleets' raw trips with common names and time fields, nothing filtered."""
    norm = normalized_from(spark, RawSource(source_dir))
    return norm.select(*[f.name for f in NORMALIZED_TRIPS.fields])


def cleaning_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows entering and leaving each cleaning step, per fleet."""
    return quality.cleaning_funnel(normalized_from(spark, RawSource(source_dir)))


def cleaning_funnel_by_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaning funnel per fleet and monthly source file."""
    norm = normalized_from(spark, RawSource(source_dir), keep=("source_file",))
    return quality.cleaning_funnel_by_file(norm)


def cleaning_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline figures of a cleaning run per fleet."""
    return quality.cleaning_totals(normalized_from(spark, RawSource(source_dir)))


def _clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean trips of both fleets as the session's cleaning job published them."""
    return read_clean_trips(spark, _cleaned_workspace(spark, source_dir))


def read_trip_folders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both fleets' folders of monthly files, whose column types may differ, as one table of rows as delivered."""
    trips = delivered_trips(raw_trips(spark, RawSource(source_dir), FLEETS, with_source=True))
    if trips is None:
        raise FileNotFoundError(f"no trip input under {source_dir}")
    return trips


def quarantine_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw trip that cleaning drops, as delivered, with the first rule it fails.

    All trips are judged and written in one pass, and the dropped ones copied into a table of
    their own. Parting them while writing would sort them, and so hold each task's rows in memory.
    """
    parted = parted_trips(tagged_deliveries(raw_trips(spark, RawSource(source_dir), FLEETS, with_source=True)))
    root = _workspace(spark, "quarantine_trips").root
    write_table(parted, f"{root}/parted_trips")
    dropped = spark.read.schema(parted.schema).parquet(f"{root}/parted_trips").where("NOT is_clean")
    write_table(dropped.select("taxi_type", "source_file", "step", "rule", "delivered.*"), f"{root}/quarantined_trips")
    return spark.read.parquet(f"{root}/quarantined_trips")


def repeated_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip records delivered more than once, and the revenue that the repeats add."""
    return _repeated_trips(tagged_deliveries(raw_trips(spark, RawSource(source_dir), FLEETS, with_source=True)))


def zone_hour_balance(spark: SparkSession, source_dir: str, fleets=()) -> DataFrame:
    """Taxis arriving in and leaving each zone, hour by hour."""
    clean = read_clean_trips(spark, _cleaned_workspace(spark, source_dir), fleets or FLEETS)
    return reports.zone_hour_balance(clean, dim_location(spark, source_dir))


def validate_clean_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eight invariants of the clean trips; raises when any is broken."""
    checks = quality.validate_trips(_clean(spark, source_dir))
    rows = quality.assert_valid(checks)
    return spark.createDataFrame(rows, checks.schema)


def trip_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per fleet: trips, date range, and exact min/median/max of fare and duration."""
    return quality.trip_summary(_clean(spark, source_dir))


def approx_trip_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per fleet and month: the trip summary with approximate medians."""
    return quality.approx_trip_summary(_clean(spark, source_dir))


# ---------------------------------------------------------------- batch jobs


def land_trip_months(spark: SparkSession, source_dir: str, fleets=FLEETS, months=None, destination: str | None = None) -> DataFrame:
    """Land the wanted fleet months (default: 2025) and report each partition.

    ``destination`` is a workspace folder; months already landed there are
    skipped. Without one a new folder is used.
    """
    ws = Workspace(destination) if destination else _workspace(spark, "land_trip_months")
    raw = raw_trips(spark, RawSource(source_dir), fleets, with_source=True)
    return land_trips(spark, raw, ws, fleets, months)


def file_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the default months, then list the landed files per fleet."""
    ws = _workspace(spark, "file_inventory")
    raw = raw_trips(spark, RawSource(source_dir), FLEETS, with_source=True)
    land_trips(spark, raw, ws)
    return _file_inventory(spark, ws.landed)


def land_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flatten the weather payloads into the raw weather table."""
    ws = _workspace(spark, "land_weather")
    return _land_weather(spark, RawSource(source_dir).table(spark, "weather_payloads"), ws)


def clean_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the weather payloads, then fill gaps and add the rain and snow flags."""
    ws = _workspace(spark, "clean_weather")
    _land_weather(spark, RawSource(source_dir).table(spark, "weather_payloads"), ws)
    return clean_weather_job(spark, ws)


def load_holidays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flatten the holiday payloads into the raw and clean holiday tables."""
    ws = _workspace(spark, "load_holidays")
    return _load_holidays(spark, RawSource(source_dir).table(spark, "holiday_payloads"), ws)


def clean_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land every delivered month, clean each fleet into its table, validate, and return the clean rows."""
    ws = _workspace(spark, "clean_trips")
    land_delivered(spark, raw_trips(spark, RawSource(source_dir), FLEETS, with_source=True), ws)
    return clean_trips_job(spark, ws)


def _refresh(spark: SparkSession, source_dir: str, ws: Workspace) -> Warehouse:
    land_delivered(spark, raw_trips(spark, RawSource(source_dir), FLEETS, with_source=True), ws)
    clean_trips_job(spark, ws)
    return _model(spark, source_dir, ws)


def _model(spark: SparkSession, source_dir: str, ws: Workspace) -> Warehouse:
    """Publish the warehouse of a workspace whose trips are clean."""
    src = RawSource(source_dir)
    _land_weather(spark, src.table(spark, "weather_payloads"), ws)
    _load_holidays(spark, src.table(spark, "holiday_payloads"), ws)
    clean_weather_job(spark, ws)
    return build_warehouse_job(spark, ws, src.table(spark, "taxi_zones"))


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run landing and cleaning, publish the star schema, and return the published fact."""
    ws = _workspace(spark, "build_warehouse")
    wh = _refresh(spark, source_dir, ws)
    return wh.fact_trips.drop("trip_year")


def refresh_warehouse(spark: SparkSession, source_dir: str, destination: str | None = None) -> DataFrame:
    """Land, clean and model in order; one row per published warehouse table with its row count.

    ``destination`` is a workspace folder; a run into the same folder after a stop
    skips the months already landed. Without one a new folder is used. The
    counts are printed.
    """
    ws = Workspace(destination) if destination else _workspace(spark, "refresh_warehouse")
    wh = _refresh(spark, source_dir, ws)
    tables = wh.tables()
    parts = [
        tables[name].agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name in WAREHOUSE_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    rows = out.collect()
    for r in rows:
        print(f"{r['table_name']}: {r['row_count']} rows")
    return spark.createDataFrame(rows, out.schema)


def extend_warehouse(spark: SparkSession, source_dir: str, months=None, destination: str | None = None) -> DataFrame:
    """Add newly delivered file months to a published warehouse; rows before and after per fleet and pickup month.

    ``months`` holds (year, month) pairs named by the monthly files, by default
    the latest. ``destination`` is the folder of the releases; where it has none,
    the other delivered months are published first. Without it a new folder is
    used. ``releases.open_warehouse`` reads the result.
    """
    root, src = destination or _workspace(spark, "extend_warehouse").root, RawSource(source_dir)
    raw = raw_trips(spark, src, FLEETS, with_source=True)
    delivered = sorted({month for months in delivered_months(raw).values() for month in months})
    wanted = [tuple(m) for m in months] if months else delivered[-1:]
    others = [src.table(spark, name) for name in ("taxi_zones", "weather_payloads", "holiday_payloads")]
    earlier = [m for m in delivered if m not in wanted]
    if earlier and not releases.current_release(spark, root)["number"]:
        releases.extend(spark, root, raw, earlier, *others)
    return releases.extend(spark, root, raw, wanted, *others)


def build_zone_coords(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zone centroids from the vertex table, published as a CSV and read back."""
    ws = _workspace(spark, "build_zone_coords")
    return _build_zone_coords(spark, RawSource(source_dir).table(spark, "zone_vertices"), ws)


def table_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count, columns and emptiness of the clean and warehouse tables as published; an absent fleet has no table."""
    ws = published_workspace(spark, source_dir)
    wh = _published_tables(spark, ws)
    tables = [
        *[(f"{fleet}_clean", spark.read.parquet(path)) for fleet in FLEETS if path_exists(spark, path := ws.clean_trips(fleet))],
        ("weather_clean", spark.read.parquet(ws.clean_weather)),
        ("holidays_clean", spark.read.parquet(ws.clean_holidays)),
        *wh.tables().items(),
    ]
    return quality.table_summary(tables)


def publish_report_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the warehouse tables and five views for SQL; row count and width of each name."""
    summary = register_views(spark, _wh(spark, source_dir))
    rows = summary.collect()
    warn_empty(rows)
    return spark.createDataFrame(rows, summary.schema)


def join_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows matched by each dimension; the counts are also printed."""
    wh = _wh(spark, source_dir)
    coverage = quality.join_coverage(wh.sums(), wh.tables())
    rows = coverage.collect()
    for r in rows:
        print(f"{r['dimension']}: {r['matched_fact_rows']} of {r['fact_rows']} trips matched, {r['joined_rows']} joined rows")
    return spark.createDataFrame(rows, coverage.schema)


# ---------------------------------------------------------------- dimensions and views


def dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """The zone dimension from the zone lookup."""
    return _dim_location(spark, RawSource(source_dir).table(spark, "taxi_zones"))


def dim_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """The weather dimension, from the weather payloads alone."""
    return _dim_weather(_clean_weather(raw_weather(spark, RawSource(source_dir))))


def dim_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).dim_time.orderBy("date")


def star_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each fact row with its calendar, pickup-zone and weather attributes."""
    wh = _wh(spark, source_dir)
    return _star(wh.fact_trips, wh.dim_time, wh.dim_location, wh.dim_weather)


def trip_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and sums per fleet, date, hour and pickup zone, as published with the warehouse."""
    sums = {"total_revenue": "revenue", "total_fare": "fare", "total_tip": "tip", "total_distance": "distance"}
    whole = {"total_minutes": "duration", "total_passengers": "passengers"}
    return _wh(spark, source_dir).cube.select(
        *CUBE_KEYS,
        F.col("n").alias("total_trips"),
        *[total(m).alias(name) for name, m in sums.items()],
        *[F.col(f"s_{m}").alias(name) for name, m in whole.items()],
    )


def slice_trips(spark: SparkSession, source_dir: str, fleets=(), years=None) -> DataFrame:
    """The fact restricted to a slice (default: all fleets, all years)."""
    return _wh(spark, source_dir).slice(fleets, years)


def agg_revenue_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.agg_revenue_daily(_wh(spark, source_dir))


def agg_revenue_by_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.agg_revenue_by_zone(_wh(spark, source_dir))


def agg_heatmap_hour_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.agg_heatmap_hour_day(_wh(spark, source_dir))


def agg_weather_vs_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.agg_weather_vs_trips(_wh(spark, source_dir))


def agg_holiday_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.agg_holiday_comparison(_wh(spark, source_dir))


def view_preview(spark: SparkSession, source_dir: str, name: str = "agg_revenue_daily", n: int = 10) -> DataFrame:
    """The first ``n`` rows of one aggregate view in its own order."""
    return views.preview(views.views(_wh(spark, source_dir))[name], name, n)


# ---------------------------------------------------------------- reports


def kpi_summary(spark: SparkSession, source_dir: str, fleets=(), years=None) -> DataFrame:
    return reports.kpi_summary(_wh(spark, source_dir), fleets, years)


def market_share(spark: SparkSession, source_dir: str, fleets=(), years=None) -> DataFrame:
    return reports.market_share(spark, _wh(spark, source_dir), fleets, years)


def monthly_revenue(spark: SparkSession, source_dir: str, fleets=(), years=None) -> DataFrame:
    return reports.monthly_revenue(_wh(spark, source_dir), fleets, years)


def monthly_trips(spark: SparkSession, source_dir: str, fleets=(), years=None) -> DataFrame:
    return reports.monthly_trips(_wh(spark, source_dir), fleets, years)


def borough_revenue(spark: SparkSession, source_dir: str, fleets=(), years=None) -> DataFrame:
    return reports.borough_revenue(_wh(spark, source_dir), fleets, years)


def pickup_density(spark: SparkSession, source_dir: str, fleets=(), years=None) -> DataFrame:
    return reports.pickup_density(_wh(spark, source_dir), _coords(spark, source_dir), fleets, years)


def fleet_comparison(spark: SparkSession, source_dir: str, fleets=(), years=None) -> DataFrame:
    return reports.fleet_comparison(_wh(spark, source_dir), fleets, years)


def hour_day_counts(spark: SparkSession, source_dir: str, fleets=(), years=None) -> DataFrame:
    return reports.hour_day_counts(_wh(spark, source_dir), fleets, years)


def hour_day_pivot(spark: SparkSession, source_dir: str, fleets=(), years=None) -> DataFrame:
    return reports.hour_day_pivot(spark, _wh(spark, source_dir), fleets, years)


def temperature_demand(spark: SparkSession, source_dir: str, fleets=(), years=None) -> DataFrame:
    return reports.temperature_demand(_wh(spark, source_dir), fleets, years)


def holiday_volume(spark: SparkSession, source_dir: str, fleets=(), years=None) -> DataFrame:
    return reports.holiday_volume(_wh(spark, source_dir), fleets, years)


def fare_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.fare_stats(_wh(spark, source_dir))


def zone_trip_profile(spark: SparkSession, source_dir: str, fleets=(), years=None) -> DataFrame:
    return reports.zone_trip_profile(_wh(spark, source_dir), _coords(spark, source_dir), fleets, years)


def top_zones_by_revenue(spark: SparkSession, source_dir: str, fleets=(), years=None, k: int = 10) -> DataFrame:
    return reports.top_zones_by_revenue(_wh(spark, source_dir), fleets, years, k)


def top_zones_by_demand(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    return reports.top_zones_by_demand(_wh(spark, source_dir), k)


def zone_flows(spark: SparkSession, source_dir: str, fleets=(), years=None) -> DataFrame:
    """Where the passengers of each pickup zone go."""
    return reports.zone_flows(_wh(spark, source_dir), fleets, years)


def fleet_month_skew(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows per fleet, source month and pickup zone, largest first."""
    return reports.fleet_month_skew(raw_trips(spark, RawSource(source_dir), FLEETS, with_source=True))


# ---------------------------------------------------------------- models

DAILY_TASK = Task("daily", DAILY_FEATURES, DAILY_LABEL, "trip_date")
FARE_TASK = Task("fare", FARE_FEATURES, FARE_LABEL, "trip_id")


def daily_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per trip day with the revenue target and ten calendar and weather features."""
    return _features.daily_features(_wh(spark, source_dir))


def fare_features(spark: SparkSession, source_dir: str, fleets=(), years=None, n: int = 100_000, seed: int = 42) -> DataFrame:
    """A reproducible uniform sample of ordinary trips with seven features and the price."""
    return _features.fare_features(_wh(spark, source_dir), fleets, years, n, seed)


def sample_trips(spark: SparkSession, source_dir: str, n: int = 100_000, seed: int = 42) -> DataFrame:
    """``min(n, rows)`` ordinary trips drawn uniformly without replacement."""
    return _features.fare_features(_wh(spark, source_dir), n=n, seed=seed)


def _task_features(spark: SparkSession, source_dir: str, task: str) -> tuple[Task, DataFrame]:
    if task == "daily":
        return DAILY_TASK, daily_features(spark, source_dir)
    return FARE_TASK, fare_features(spark, source_dir)


def holdout_split(spark: SparkSession, source_dir: str, task: str = "daily", test: float = 0.2, seed: int = 42) -> DataFrame:
    """Hold-out marks of a feature table: task, row key, is_test."""
    t, df = _task_features(spark, source_dir, task)
    return holdout_table(split(df, t, test, seed), t)


def _store(spark: SparkSession, source_dir: str, task: str, fleets=(), years=None, folder: str | None = None) -> tuple[ModelStore, Callable[[], DataFrame]]:
    """The saved candidates of a task and slice, and the features to train missing ones on."""
    chosen = "-".join(sorted(set(fleets or FLEETS))) + "".join(f"-{y}" for y in sorted(set(years or ())))
    folder = folder or f"{shared_dir(spark)}/meterlake/models"
    version = RawSource(source_dir).version(spark)
    if task == "daily":
        return ModelStore(spark, folder, DAILY_TASK, chosen, version), lambda: daily_features(spark, source_dir)
    return ModelStore(spark, folder, FARE_TASK, chosen, version), lambda: fare_features(spark, source_dir, fleets, years)


def _train(spark: SparkSession, source_dir: str, task: str, fleets=(), years=None, folder: str | None = None) -> TrainResult:
    """The candidates of a task compared; only those not saved yet are trained."""
    store, features = _store(spark, source_dir, task, fleets, years, folder)
    return store.result(features)


def _fit(spark: SparkSession, source_dir: str, task: str, position: int) -> DataFrame:
    store, features = _store(spark, source_dir, task)
    return store.predictions(features, CANDIDATES[task][position][0])


def fit_random_forest(spark: SparkSession, source_dir: str, task: str = "daily") -> DataFrame:
    """Random forest predictions for the held-out rows of a task."""
    return _fit(spark, source_dir, task, 0)


def fit_gbt(spark: SparkSession, source_dir: str, task: str = "daily") -> DataFrame:
    """Boosted-tree predictions for the held-out rows of a task."""
    return _fit(spark, source_dir, task, 1)


def fit_subsampled_gbt(spark: SparkSession, source_dir: str, task: str = "daily") -> DataFrame:
    """Predictions of boosted trees trained on row (and, for days, feature) subsamples."""
    return _fit(spark, source_dir, task, 2)


def train_daily_revenue_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leaderboard of the three daily revenue candidates, the winner marked."""
    res = _train(spark, source_dir, "daily")
    for r in importance_table(spark, "daily", res.best_model, DAILY_FEATURES).collect():
        log.info("daily top feature %d: %s %.1f%%", r["rank"], r["feature"], r["importance_pct"])
    return res.leaderboard


def train_fare_model(spark: SparkSession, source_dir: str, fleets=(), years=None) -> DataFrame:
    """Leaderboard of the three trip price candidates for a fleet selection, the winner marked."""
    return _train(spark, source_dir, "fare", fleets, years).leaderboard


def publish_models(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Train and save the daily revenue model and a fare model per fleet choice; one row per saved winner.

    Models lie in ``folder``, by default below the shared checkpoint folder, where
    every later session finds them. Unchanged input trains nothing. A model
    without rows to train on or to test is left out. The models are trained side
    by side, since each one's many short jobs leave most of the cluster idle.
    """
    published_warehouse(spark, source_dir)

    def publish(choice: tuple[str, tuple[str, ...]]) -> tuple | None:
        task, fleets = choice
        name = fleets[0] if fleets else "both"
        try:
            res = _train(spark, source_dir, task, fleets, folder=folder)
        except EmptySideError as empty:
            log.warning("no %s model for %s: %s", task, name, empty)
            return None
        best = res.leaderboard.where("is_best").first()
        return task, name, res.best, res.rows, best["r2"], best["mae"]

    choices = [("daily", ()), ("fare", ("yellow",)), ("fare", ("green",)), ("fare", ())]
    with ThreadPoolExecutor(len(choices)) as pool:
        runs = [pool.submit(inheritable_thread_target(spark)(publish), choice) for choice in choices]
        rows = [row for run in runs if (row := run.result())]
    return spark.createDataFrame(rows, "task string, fleets string, model string, feature_rows bigint, r2 double, mae double")


def daily_revenue_backtest(spark: SparkSession, source_dir: str, first_test_date: dt.date = dt.date(2025, 11, 1), candidates=None) -> DataFrame:
    """Score the daily revenue candidates as forecasts: trained before ``first_test_date``, tested from it on.

    ``baseline_mae`` is the error of predicting the mean revenue of the training days.
    """
    marks = {"is_test": F.col("trip_date") >= F.lit(first_test_date), "row_key": F.col("trip_date").cast("string")}
    data = sized(daily_features(spark, source_dir).withColumns(marks)).persist()
    try:
        rows = checked(data, DAILY_TASK)
        fitted = fit_candidates(data, DAILY_TASK, candidates or CANDIDATES["daily"])
        mean = data.where("NOT is_test").agg(F.avg(DAILY_LABEL)).first()[0]
        test = data.where("is_test").agg(F.count("*").alias("n"), F.avg(F.abs(F.col(DAILY_LABEL) - F.lit(mean))).alias("mae")).first()
        scores = _regression_metrics(compared({name: scored for name, (_, scored) in fitted.items()})).collect()
    finally:
        data.unpersist()
    out = [(s["model"], s["position"], rows - test["n"], test["n"], s["r2"], s["mae"], test["mae"]) for s in scores]
    return spark.createDataFrame(out, "model string, position int, train_rows bigint, test_rows bigint, r2 double, mae double, baseline_mae double")


def _latest_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_weather(_clean_weather(raw_weather(spark, RawSource(source_dir))), RawSource(source_dir).table(spark, "weather_payloads"))


def _holidays(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_holidays(parse_holidays(RawSource(source_dir).table(spark, "holiday_payloads")))


def forecast_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue of each coming day with known weather, predicted by the winning daily revenue model."""
    last = _wh(spark, source_dir).dim_time.agg(F.max("date")).first()[0]
    days = _features.coming_days(_latest_weather(spark, source_dir), _holidays(spark, source_dir), F.lit(last))
    model = _train(spark, source_dir, "daily").best_model
    return model.transform(days).select("date", *DAILY_FEATURES, F.col("prediction").alias("predicted_revenue"))


def forecast_zone_demand(spark: SparkSession, source_dir: str, fleets=()) -> DataFrame:
    """Trips per pickup zone and hour on each coming day with known weather, beside the usual number.

    The forecast is written as a table. How well the latest month would have been
    forecast is written beside it and printed.
    """
    root = _workspace(spark, "forecast_zone_demand").root
    clean = read_clean_trips(spark, published_workspace(spark, source_dir), fleets or FLEETS)
    write_table(demand.hourly_counts(clean), f"{root}/hourly_counts")
    counts = spark.read.parquet(f"{root}/hourly_counts")
    weather, holidays = _latest_weather(spark, source_dir), _holidays(spark, source_dir)
    error = demand.latest_month_error(counts, weather, holidays)
    if error is not None:
        write_table(error, f"{root}/latest_month_error")
        for r in spark.read.parquet(f"{root}/latest_month_error").collect():
            print(f"{r['month']:%Y-%m}: mean error {r['forecast_error']:.4f} trips an hour, of usual trips {r['usual_error']:.4f}")
    last = counts.agg(F.max("date")).first()[0]
    found = demand.forecast(counts, weather, holidays, weather.where(F.col("date") > F.lit(last)).select("date"))
    zones = small_side(dim_location(spark, source_dir).select("location_id", "zone_name", "borough"))
    named = found.join(zones, "location_id", "left").select("location_id", "date", "pickup_hour", "zone_name", "borough", "usual_trips", "predicted_trips")
    write_table(named, f"{root}/zone_demand")
    return spark.read.parquet(f"{root}/zone_demand")


def score_trip_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every trip with the fare model's price for it and the gap to what was charged; written as a table."""
    trips = _features.trip_price_features(_wh(spark, source_dir), _latest_weather(spark, source_dir))
    priced = _train(spark, source_dir, "fare").best_model.transform(trips)
    gap = (F.col("total_amount") - F.col("prediction")).alias("price_gap")
    path = f"{_workspace(spark, 'score_trip_prices').root}/trip_prices"
    write_table(priced.select(*trips.columns, F.col("prediction").alias("predicted_price"), gap), path)
    return spark.read.parquet(path)


def regression_metrics(spark: SparkSession, source_dir: str, task: str = "daily") -> DataFrame:
    """R squared and mean absolute error of the three candidates on the held-out rows."""
    res = _train(spark, source_dir, task)
    return _regression_metrics(res.predictions)


def select_best(spark: SparkSession, source_dir: str, task: str = "daily") -> DataFrame:
    """The winning candidate of a task."""
    res = _train(spark, source_dir, task)
    return _select_best(_regression_metrics(res.predictions))


def feature_importance(spark: SparkSession, source_dir: str, task: str = "daily") -> DataFrame:
    """The winner's three most important features as percentages."""
    res = _train(spark, source_dir, task)
    feats = DAILY_FEATURES if task == "daily" else FARE_FEATURES
    return importance_table(spark, task, res.best_model, feats)


def describe_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean, deviation, minimum and maximum of both training targets."""
    d = reports.describe_measure(daily_features(spark, source_dir), DAILY_LABEL)
    f = reports.describe_measure(fare_features(spark, source_dir), FARE_LABEL)
    return d.select(F.lit(DAILY_LABEL).alias("target"), "*").unionByName(f.select(F.lit(FARE_LABEL).alias("target"), "*"))


def score_scenarios(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted prices of the five standard trips with the winning fare model (all fleets)."""
    res = _train(spark, source_dir, "fare")
    return _score_scenarios(res.best_model, standard_scenarios(spark))


def _zone_prices(spark: SparkSession, source_dir: str, fleets=(), years=None, scenarios=None) -> DataFrame:
    res = _train(spark, source_dir, "fare", fleets, years)
    profile = zone_trip_profile(spark, source_dir, fleets, years)
    return _price_zones(res.best_model, profile, scenarios or scenario_grid())


def zone_prices(spark: SparkSession, source_dir: str, fleets=(), years=None) -> DataFrame:
    """Predicted price of each zone's typical trip per fleet and scenario."""
    return _zone_prices(spark, source_dir, fleets, years).drop("avg_distance", "avg_duration")


def scaled_zone_prices(spark: SparkSession, source_dir: str, fleets=(), years=None) -> DataFrame:
    """Zone prices scaled to 0..1 within each scenario."""
    return _scaled(_zone_prices(spark, source_dir, fleets, years))


def price_summary(spark: SparkSession, source_dir: str, fleets=(), years=None) -> DataFrame:
    """Cheapest, mean and dearest predicted zone price per scenario."""
    return _summary(_zone_prices(spark, source_dir, fleets, years))


def score_zone_prices(spark: SparkSession, source_dir: str, fleets=(), years=None, scenarios=None) -> DataFrame:
    """Train the fare model, price every zone under the scenarios, publish prices and summary."""
    ws = _workspace(spark, "score_zone_prices")
    prices = _zone_prices(spark, source_dir, fleets, years, scenarios)
    write_table(prices, f"{ws.root}/zone_prices")
    written = spark.read.parquet(f"{ws.root}/zone_prices")
    write_table(_summary(written), f"{ws.root}/price_summary")
    return _scaled(written)


def zone_price_grid(spark: SparkSession, source_dir: str, fleets=(), years=None) -> DataFrame:
    """Price every zone's typical trip under all day types, weather conditions and temperatures.

    Written partitioned by scenario, so that a map reads one scenario at a time.
    """
    prices = with_scaled_price(_zone_prices(spark, source_dir, fleets, years, full_scenario_grid()))
    path = f"{_workspace(spark, 'zone_price_grid').root}/zone_price_grid"
    write_table(prices.repartition("day_type", "condition"), path, partition_by=["day_type", "condition"])
    return spark.read.parquet(path).select(*prices.columns)
