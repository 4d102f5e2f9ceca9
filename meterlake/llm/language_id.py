"""Language identification in two steps: the family first, then the language within it.

Linear support vector machines on character trigrams decide one pair at a time:
first between language families, then between the languages of the winning
family, so closely related languages are told apart by a machine that has seen
only them.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm import ngrams
from meterlake.llm.tables import held_out, table

BITS = 16
# Training documents per language; the driver holds their feature counts only.
DOCUMENTS_PER_LANGUAGE = 700
UNKNOWN = "und"

# Family of each language code; a language missing here forms a family of its own.
FAMILIES = {
    "germanic": ["da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "baltic": ["lt", "lv"],
    "uralic": ["et", "fi", "hu"],
    "turkic": ["az", "kk", "tr", "uz"],
    "indic": ["bn", "hi", "mr", "ne", "pa", "ur"],
    "semitic": ["ar", "he", "mt"],
}

# Trigram shares are small; this brings them to the size a margin of 1 asks for.
_SCALE = 50.0


def family(language: str) -> str:
    return next((f for f, members in FAMILIES.items() if language in members), language)


@dataclass(frozen=True)
class LanguageModel:
    """Weights and bias per pair of families or of languages; a positive margin means the first."""

    languages: list[str]
    pairs: list[tuple[str, str]]
    weights: np.ndarray
    bias: np.ndarray

    def _decide(self, options: list[str], margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per row the option that wins most pairs (ties: larger margin sum), and its smallest margin."""
        wins = np.zeros((len(margins), len(options)))
        least = np.full((len(margins), len(options)), np.inf)
        for a, b in combinations(range(len(options)), 2):
            m = margins[:, self.pairs.index((options[a], options[b]))]
            wins[:, a] += (m >= 0) + 1e-3 * np.tanh(m)
            wins[:, b] += (m < 0) - 1e-3 * np.tanh(m)
            least[:, a] = np.minimum(least[:, a], m)
            least[:, b] = np.minimum(least[:, b], -m)
        best = wins.argmax(1)
        return best, least[np.arange(len(best)), best]

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and confidence (0 to 1) per text; ``und`` with 0 for a text without letters."""
        known = np.array([any(map(str.isalpha, t or "")) for t in texts], bool)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        margins = _SCALE * ngrams.mean_weights([t.lower() if t else t for t in texts], self.weights, words=False) + self.bias
        families = sorted({family(x) for x in self.languages})
        first, sure = self._decide(families, margins)
        out = np.full(len(texts), UNKNOWN, object)
        for i, name in enumerate(families):
            at = np.flatnonzero(first == i)
            members = [x for x in self.languages if family(x) == name]
            second, within = self._decide(members, margins[at])
            out[at] = np.array(members, object)[second]
            sure[at] = np.minimum(sure[at], within)
        out[~known] = UNKNOWN
        score = np.where(known, 1 / (1 + np.exp(-2 * np.clip(sure, -15, 15))), 0.0)
        return out.tolist(), score

    def language(self, text: str | Column = "text") -> Column:
        """Struct of ``lang_pred`` and ``score`` of a text column."""

        @F.arrow_udf("lang_pred string, score double")
        def identify(texts: pa.Array) -> pa.Array:
            names, score = self.predict(texts.to_pylist())
            return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score)], ["lang_pred", "score"])

        # Otherwise Spark may repeat the work for each expression that uses the result.
        return identify.asNondeterministic()(text)


def train_pair(rows: list[tuple[np.ndarray, np.ndarray]], sign: np.ndarray, epochs: int = 8, penalty: float = 1.0, seed: int = 7) -> tuple[np.ndarray, float]:
    """A linear support vector machine by dual coordinate descent (hinge loss)."""
    rng = np.random.default_rng(seed)
    w, bias, alpha = np.zeros(1 << BITS), 0.0, np.zeros(len(rows))
    norm = np.array([_SCALE**2 * (share @ share) + 1 for _, share in rows])
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            ids, share = rows[i]
            slack = 1 - sign[i] * (_SCALE * (share @ w[ids]) + bias)
            new = min(max(alpha[i] + slack / norm[i], 0.0), penalty)
            step = (new - alpha[i]) * sign[i]
            if step:
                alpha[i] = new
                w[ids] += step * _SCALE * share
                bias += step
    return w, bias


def fit(docs: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from about ``per_language`` documents of every language given, none held out."""
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out())
    n_by = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not n_by:
        return LanguageModel([], [], np.zeros((1 << BITS, 0)), np.zeros(0))
    languages = sorted(n_by)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    chosen = F.lit(False)
    for name in languages:
        chosen = chosen | ((F.col("lang") == name) & (draw < per_language / n_by[name]))

    def count(batches):
        for b in batches:
            got = [ngrams.counted(t.lower(), BITS, words=False) for t in b.column("text").to_pylist()]
            yield pa.record_batch(
                {
                    "doc_id": b.column("doc_id"),
                    "lang": b.column("lang"),
                    "ids": pa.array([g[0] for g in got], pa.list_(pa.int32())),
                    "share": pa.array([g[1] for g in got], pa.list_(pa.float32())),
                }
            )

    sample = usable.where(chosen).select(F.col("doc_id").cast("string"), "lang", "text")
    got = sample.mapInArrow(count, "doc_id string, lang string, ids array<int>, share array<float>").toArrow()
    got = got.sort_by([("doc_id", "ascending"), ("lang", "ascending")])
    names = np.array(got.column("lang").to_pylist(), object)
    rows = [(i.values.to_numpy(), s.values.to_numpy().astype(float)) for i, s in zip(got.column("ids"), got.column("share"))]
    groups = np.array([family(x) for x in names], object)
    pairs, weights, bias = [], [], []

    def learn(options: list[str], of: np.ndarray) -> None:
        for a, b in combinations(options, 2):
            at = np.flatnonzero((of == a) | (of == b))
            w, b0 = train_pair([rows[i] for i in at], np.where(of[at] == a, 1.0, -1.0))
            pairs.append((a, b))
            weights.append(w)
            bias.append(b0)

    families = sorted({family(x) for x in languages})
    learn(families, groups)
    for name in families:
        learn([x for x in languages if family(x) == name], names)
    stacked = np.stack(weights, 1) if weights else np.zeros((1 << BITS, 0))
    return LanguageModel(languages, pairs, stacked.astype(np.float32), np.array(bias))


def identify_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document; its own ``lang`` is only learned from, never looked up.

    One row per row of ``documents``. A text that is null or has no letter is
    ``und`` with score 0; a null ``doc_id`` stays null and is not held out.
    """
    docs = table(spark, source_dir, "documents")
    found = docs.select("doc_id", held_out().alias("held_out"), fit(docs).language("text").alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
