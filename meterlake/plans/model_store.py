"""Fitted models in storage, so that a later session scores without training.

Each candidate of a task has a folder of its own, named after the task, the
slice of trips, the state of the input files and the training settings. Model and
held-out predictions are written first, and a small file that names them last:
a candidate is found whole or not at all. When an input or a setting changes, so
does the folder, and the candidate is trained again. Only candidates that are
asked for and not found are trained.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from hashlib import sha256

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from meterlake.plans.models import CANDIDATES, Task, TrainResult, checked, compared, fit_candidates, leaderboard, sized, split
from meterlake.sources.files import path_exists, publish_text, read_text, write_table

READY = "ready.json"
PREDICTIONS = "task string, row_key string, label double, prediction double"


class ModelStore:
    """The candidates of one task and slice, for one state of the input."""

    def __init__(self, spark: SparkSession, folder: str, task: Task, slice_name: str, input_version: str, candidates: Sequence[tuple[str, str, dict]] | None = None):
        self.spark, self.task = spark, task
        self.candidates = list(candidates or CANDIDATES[task.name])
        self.folder = f"{folder}/{task.name}/{slice_name}/{input_version}"

    def _place(self, candidate: tuple[str, str, dict]) -> str:
        settings = sha256(repr((candidate, self.task)).encode()).hexdigest()[:16]
        return f"{self.folder}/{candidate[0]}-{settings}"

    def _found(self, candidate: tuple[str, str, dict]) -> dict | None:
        """Folder and training size of a saved candidate."""
        ready = f"{self._place(candidate)}/{READY}"
        return json.loads(read_text(self.spark, ready)) if path_exists(self.spark, ready) else None

    def saved(self, features: Callable[[], DataFrame], names: Sequence[str] | None = None) -> dict[str, dict]:
        """Where the named candidates (default: all) are saved; ``features`` is called only if one has to be trained."""
        wanted = [c for c in self.candidates if names is None or c[0] in names]
        missing = [c for c in wanted if self._found(c) is None]
        if missing:
            # Features are held while they are counted and split, the split while the learners go over it many times.
            table = features().persist()
            data = sized(split(table, self.task)).persist()
            try:
                rows = checked(data, self.task)
                for candidate, (model, predictions) in zip(missing, fit_candidates(data, self.task, missing).values()):
                    place = f"{self._place(candidate)}/{uuid.uuid4().hex}"
                    model.write().save(f"{place}/model")
                    write_table(predictions.coalesce(1), f"{place}/predictions")
                    publish_text(self.spark, f"{self._place(candidate)}/{READY}", json.dumps({"place": place, "rows": rows}))
            finally:
                data.unpersist()
                table.unpersist()
        return {c[0]: self._found(c) for c in wanted}

    def predictions(self, features: Callable[[], DataFrame], name: str) -> DataFrame:
        """One candidate's predictions for the held-out rows; trains no other candidate."""
        return self._read(self.saved(features, [name])[name])

    def _read(self, found: dict) -> DataFrame:
        return self.spark.read.schema(PREDICTIONS).parquet(f"{found['place']}/predictions")

    def result(self, features: Callable[[], DataFrame]) -> TrainResult:
        """All candidates compared, and the winner."""
        found = self.saved(features)
        predictions = compared({name: self._read(f) for name, f in found.items()})
        board, best = leaderboard(predictions)
        model = PipelineModel.load(f"{found[best]['place']}/model")
        return TrainResult(self.task, board, predictions, best, model, found[best]["rows"])
