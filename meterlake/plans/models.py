"""Tree regressors for daily revenue and trip price, trained and scored with MLlib.

Training data is a feature DataFrame split by hash marks into train and
held-out rows. Each candidate is a ``Pipeline`` of ``VectorAssembler`` and an
MLlib tree ensemble, fitted on the executors; only metrics, importances and
the fitted model reach the driver. Scoring is ``model.transform`` on a
DataFrame, so pricing every zone under every scenario is one distributed job.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from meterlake.operators.sampling import copy_number, holdout_marks

log = logging.getLogger(__name__)

# MLlib's largest tree depth, used where a tree has no depth limit of its own.
MAX_DEPTH = 30

# Candidate settings per task: (model name, estimator kind, parameters).
CANDIDATES = {
    "daily": [
        ("random_forest", "rf", {"numTrees": 200, "maxDepth": MAX_DEPTH, "featureSubsetStrategy": "all"}),
        ("gbt", "gbt", {"maxIter": 200, "stepSize": 0.05, "maxDepth": 4}),
        (
            "subsampled_gbt",
            "gbt",
            {"maxIter": 300, "stepSize": 0.05, "maxDepth": 4, "subsamplingRate": 0.8, "featureSubsetStrategy": "0.8"},
        ),
    ],
    "fare": [
        ("random_forest", "rf", {"numTrees": 50, "maxDepth": 10, "featureSubsetStrategy": "all"}),
        ("gbt", "gbt", {"maxIter": 100, "stepSize": 0.1, "maxDepth": 5}),
        ("subsampled_gbt", "gbt", {"maxIter": 150, "stepSize": 0.1, "maxDepth": 5, "subsamplingRate": 0.8}),
    ],
}


@dataclass
class Task:
    name: str
    features: list[str]
    label: str
    key: str


def estimator(kind: str, features: Sequence[str], label: str, params: dict, seed: int = 42) -> Pipeline:
    """A two-stage pipeline: assemble the features, fit one tree ensemble."""
    asm = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")
    cls = RandomForestRegressor if kind == "rf" else GBTRegressor
    reg = cls(featuresCol="features", labelCol=label, predictionCol="prediction", seed=seed, **params)
    return Pipeline(stages=[asm, reg])


def split(df: DataFrame, task: Task, test: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``is_test`` (about ``test`` of the rows) and ``row_key`` (the key as text)."""
    cols = [task.key, *task.features, task.label]
    df = copy_number(df, "_copy")
    marks = {"is_test": holdout_marks(df, cols, test, seed, "_copy"), "row_key": F.col(task.key).cast("string")}
    return df.withColumns(marks).drop("_copy")


def holdout_table(split_df: DataFrame, task: Task) -> DataFrame:
    return split_df.select(F.lit(task.name).alias("task"), "row_key", "is_test")


def fit_predict(split_df: DataFrame, task: Task, kind: str, params: dict) -> tuple[PipelineModel, DataFrame]:
    """Fit on the training rows; predict the held-out rows as (task, row_key, label, prediction)."""
    model = estimator(kind, task.features, task.label, params).fit(split_df.filter(~F.col("is_test")))
    scored = model.transform(split_df.filter(F.col("is_test")))
    out = scored.select(
        F.lit(task.name).alias("task"),
        "row_key",
        F.col(task.label).cast("double").alias("label"),
        F.col("prediction").cast("double").alias("prediction"),
    )
    return model, out


def regression_metrics(scored: DataFrame) -> DataFrame:
    """Per model: rows, R squared (NULL when all labels are equal) and mean absolute error.

    Input columns: model, position, label, prediction. Rows with a NULL label
    or prediction are skipped. The label mean is a per-model aggregate joined
    back by broadcast (one row per model).
    """
    s = scored.filter(F.col("label").isNotNull() & F.col("prediction").isNotNull())
    means = s.groupBy("model").agg(F.avg("label").alias("_mean"))
    j = s.join(F.broadcast(means), "model")
    err = F.col("label") - F.col("prediction")
    g = j.groupBy("model", "position").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.sum(err * err).alias("_sse"),
        F.sum((F.col("label") - F.col("_mean")) ** 2).alias("_sst"),
        F.avg(F.abs(err)).alias("mae"),
    )
    r2 = F.when(F.col("_sst") > 0, F.lit(1.0) - F.col("_sse") / F.col("_sst"))
    return g.select("model", F.col("position").cast("int"), "rows", r2.alias("r2"), F.col("mae").cast("double"))


def select_best(metrics: DataFrame) -> DataFrame:
    """The model with the highest R squared (NULL last); the earlier position wins a tie."""
    return metrics.orderBy(F.desc_nulls_last("r2"), F.asc("position")).limit(1).select("model", "position", "r2", "mae")


def importance_table(spark: SparkSession, task: str, model: PipelineModel, features: Sequence[str], k: int = 3) -> DataFrame:
    """The ``k`` most important features of a fitted model, as percentages of the total."""
    imp = model.stages[-1].featureImportances.toArray().tolist()
    total = sum(imp) or 1.0
    rows = [(f, 100.0 * v / total) for f, v in zip(features, imp)]
    rows.sort(key=lambda r: (-r[1], r[0]))
    schema = StructType(
        [
            StructField("task", StringType()),
            StructField("rank", IntegerType()),
            StructField("feature", StringType()),
            StructField("importance_pct", DoubleType()),
        ]
    )
    return spark.createDataFrame([(task, i + 1, f, v) for i, (f, v) in enumerate(rows[:k])], schema)


# Rows per partition of a training set. Training sets are bounded (a sample of at most
# 100,000 trips, one row per day), and tree learners run one job per level and round,
# so fewer, fuller partitions spend less time scheduling tasks.
ROWS_PER_PARTITION = 50_000


def sized(df: DataFrame) -> DataFrame:
    """``df`` in ceil(rows / ROWS_PER_PARTITION) partitions, at most the default parallelism."""
    rows = df.count()
    parallel = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(1, min(parallel, math.ceil(rows / ROWS_PER_PARTITION))))


class EmptySideError(ValueError):
    """A split leaves no rows to train on, or none to test."""


def checked(split_df: DataFrame, task: Task) -> int:
    """The number of rows of a split; an error if either side is empty."""
    rows = {r["is_test"]: r["count"] for r in split_df.groupBy("is_test").count().collect()}
    for side, name in ((False, "train on"), (True, "test")):
        if not rows.get(side):
            raise EmptySideError(f"{task.name}: no rows to {name}")
    return sum(rows.values())


def fit_candidates(split_df: DataFrame, task: Task, candidates: Sequence[tuple[str, str, dict]]) -> dict[str, tuple[PipelineModel, DataFrame]]:
    """Fit candidates side by side; each one's model and predictions for the held-out rows, by name.

    Tree learners run many short jobs, so several learners together use the
    cluster that one would leave idle.
    """

    def fit(candidate: tuple[str, str, dict]) -> tuple[PipelineModel, DataFrame]:
        return fit_predict(split_df, task, *candidate[1:])

    with ThreadPoolExecutor(len(candidates)) as pool:
        runs = [pool.submit(inheritable_thread_target(split_df.sparkSession)(fit), c) for c in candidates]
        return {c[0]: run.result() for c, run in zip(candidates, runs)}


@dataclass
class TrainResult:
    """Leaderboard, held-out predictions and winning model of one training run."""

    task: Task
    leaderboard: DataFrame
    predictions: DataFrame
    best: str
    best_model: PipelineModel
    rows: int


def leaderboard(predictions: DataFrame) -> tuple[DataFrame, str]:
    """One row per candidate with its scores and ``is_best``, and the winner's name."""
    rows = sorted(regression_metrics(predictions).collect(), key=lambda r: r["position"])
    # Same rule as select_best, applied to the few collected metric rows.
    best = min(rows, key=lambda r: (r["r2"] is None, -(r["r2"] or 0.0), r["position"]))["model"]
    for r in rows:
        log.info("%s: r2=%s mae=%s", r["model"], r["r2"], r["mae"])
    schema = "model string, position int, r2 double, mae double, is_best boolean"
    board = [(r["model"], r["position"], r["r2"], r["mae"], r["model"] == best) for r in rows]
    return predictions.sparkSession.createDataFrame(board, schema), best


def compared(predictions: dict[str, DataFrame]) -> DataFrame:
    """The candidates' predictions as one table, numbered in the order given."""
    parts = [df.withColumns({"model": F.lit(name), "position": F.lit(i)}) for i, (name, df) in enumerate(predictions.items(), start=1)]
    return reduce(DataFrame.unionByName, parts)
