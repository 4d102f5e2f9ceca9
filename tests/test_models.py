"""Model training mechanics on a planted signal, and metrics against MLlib's evaluator."""

from pathlib import Path

import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F

from meterlake.plans.model_store import ModelStore
from meterlake.plans.models import EmptySideError, Task, regression_metrics, select_best
from meterlake.plans.scoring import price_summary, scaled_zone_prices

# Small ensembles keep the test fast; the production settings live in CANDIDATES.
SMALL = [
    ("random_forest", "rf", {"numTrees": 10, "maxDepth": 5, "featureSubsetStrategy": "all"}),
    ("gbt", "gbt", {"maxIter": 10, "stepSize": 0.3, "maxDepth": 3}),
    ("subsampled_gbt", "gbt", {"maxIter": 10, "stepSize": 0.3, "maxDepth": 3, "subsamplingRate": 0.8}),
]


@pytest.fixture(scope="module")
def planted(spark):
    df = spark.range(3000).select(
        F.col("id").alias("trip_id"),
        (F.col("id") % 97 / 10.0).alias("trip_distance"),
        (F.col("id") % 41).cast("double").alias("duration_minutes"),
    )
    return df.withColumn("total_amount", 3.0 + 2.5 * F.col("trip_distance") + 0.4 * F.col("duration_minutes"))


TASK = Task("fare", ["trip_distance", "duration_minutes"], "total_amount", "trip_id")


def test_candidates_beat_the_mean(spark, planted, scratch):
    res = ModelStore(spark, scratch, TASK, "all", "v1", SMALL).result(lambda: planted)
    board = res.leaderboard.collect()
    assert [r["position"] for r in board] == [1, 2, 3]
    assert sum(r["is_best"] for r in board) == 1
    assert all(r["r2"] > 0.5 for r in board)
    imp = res.best_model.stages[-1].featureImportances.toArray()
    assert abs(sum(imp) - 1.0) < 1e-9


def test_saved_models_score_without_training(spark, planted, scratch):
    def no_features():
        raise AssertionError("trained again")

    first = ModelStore(spark, scratch, TASK, "all", "v1", SMALL)
    alone = first.predictions(lambda: planted, "gbt")
    assert [p.name for p in Path(scratch, "fare/all/v1").iterdir()][0].startswith("gbt-") and alone.count() > 0
    trained = first.result(lambda: planted)
    found = ModelStore(spark, scratch, TASK, "all", "v1", SMALL).result(no_features)
    assert found.leaderboard.collect() == trained.leaderboard.collect() and found.rows == 3000
    scores = [r.best_model.transform(planted).select("prediction").collect() for r in (trained, found)]
    assert scores[0] == scores[1]
    for changed in (ModelStore(spark, scratch, TASK, "all", "v2", SMALL), ModelStore(spark, scratch, TASK, "all", "v1", [("gbt", "gbt", {"maxIter": 2})])):
        with pytest.raises(AssertionError):
            changed.result(no_features)


def test_features_are_computed_once(spark, planted, scratch):
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(len(batch))
            yield batch

    features = planted.mapInArrow(counted, planted.schema)
    ModelStore(spark, scratch, TASK, "all", "v1", SMALL[:1]).saved(lambda: features)
    assert computed.value == 3000


def test_a_side_without_rows_is_an_error(spark, planted, scratch):
    with pytest.raises(EmptySideError):
        ModelStore(spark, scratch, TASK, "all", "v1", SMALL).result(lambda: planted.limit(1))


def test_metrics_agree_with_evaluator(spark):
    rows = [("m", 1, float(i), float(i) + (i % 3 - 1) * 0.5) for i in range(50)]
    scored = spark.createDataFrame(rows, "model string, position int, label double, prediction double")
    m = regression_metrics(scored).collect()[0]
    ev = RegressionEvaluator(labelCol="label", predictionCol="prediction")
    assert m["r2"] == pytest.approx(ev.evaluate(scored, {ev.metricName: "r2"}))
    assert m["mae"] == pytest.approx(ev.evaluate(scored, {ev.metricName: "mae"}))


def test_constant_labels_give_null_r2_and_tie_goes_to_earlier(spark):
    rows = [("a", 2, 1.0, 1.0), ("b", 1, 1.0, 2.0), ("c", 3, 2.0, 1.0), ("c", 3, 3.0, 3.0), ("d", 4, 2.0, 1.0), ("d", 4, 3.0, 3.0)]
    scored = spark.createDataFrame(rows, "model string, position int, label double, prediction double")
    metrics = regression_metrics(scored)
    by = {r["model"]: r for r in metrics.collect()}
    assert by["a"]["r2"] is None and by["b"]["r2"] is None
    assert select_best(metrics).collect()[0]["model"] == "c"


def test_equal_prices_scale_to_zero(spark):
    rows = [("yellow", i, "weekday", "clear", 18.0, 10.0) for i in range(1, 4)]
    prices = spark.createDataFrame(
        rows, "taxi_type string, location_id int, day_type string, condition string, temp_mean_c double, predicted_price double"
    )
    assert {r["price_scaled"] for r in scaled_zone_prices(prices).collect()} == {0.0}
    s = price_summary(prices).collect()[0]
    assert (s["zones"], s["cheapest"], s["mean_price"], s["dearest"]) == (3, 10.0, 10.0, 10.0)
