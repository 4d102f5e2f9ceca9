"""Classifiers and rules on texts: held-out accuracy, odd rows, and brute-force counts."""

import collections
import re

import numpy as np
import pytest

from meterlake.llm import language_id, mixing, quality_model, quality_rules, toxicity

DOCS = "doc_id long, text string, lang string, source string, score string"


def documents(spark, rows):
    """Documents with an extra column whose name clashes with one of the results."""
    return spark.createDataFrame([(*r, "x") for r in rows], DOCS)


# Made up for the tests: nulls, blanks, a repeated row, a null id, a long text.
ODD = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \n\t ", "en", "a"),
    (4, "12 345 ---", None, "a"),
    (5, "the same row", "en", "a"),
    (5, "the same row", "en", "a"),
    (None, "no id here", "en", None),
    (7, "word " * 300_000, "en", "b"),
]


@pytest.fixture
def folder(spark, tmp_path):
    """A source folder of odd documents with no usable labels."""
    documents(spark, ODD).write.parquet(f"{tmp_path}/odd/documents.parquet")
    spark.createDataFrame([(5, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/odd/labels.parquet")
    documents(spark, []).write.parquet(f"{tmp_path}/empty/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/empty/labels.parquet")
    return str(tmp_path)


@pytest.mark.parametrize(
    "query",
    [quality_model.score_documents, language_id.identify_documents, toxicity.score_documents, quality_rules.filter_documents, mixing.mix_documents],
)
def test_odd_and_empty_tables_keep_their_rows(spark, folder, query):
    rows = query(spark, f"{folder}/odd").collect()
    assert sorted(str(r["doc_id"]) for r in rows) == sorted(str(r[0]) for r in ODD)
    assert query(spark, f"{folder}/empty").count() == 0


@pytest.mark.parametrize("query, label, least", [(quality_model.score_documents, "quality", 0.95), (toxicity.score_documents, "toxic", 0.93)])
def test_held_out_accuracy(spark, medium_dir, query, label, least):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    rows = query(spark, medium_dir).where("held_out").join(labels, "doc_id").collect()
    assert rows and sum(r["predicted"] == r[label] for r in rows) / len(rows) >= least
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_toxicity_fit_does_not_depend_on_partitions(spark, small_dir):
    docs, labels = (spark.read.parquet(f"{small_dir}/{name}.parquet") for name in ("documents", "labels"))
    assert toxicity.fit(docs.repartition(7), labels) == toxicity.fit(docs.repartition(3, "source"), labels)


def test_language_accuracy_and_texts_without_letters(spark, medium_dir, folder):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "lang")
    rows = language_id.identify_documents(spark, medium_dir).where("held_out").join(docs, "doc_id").collect()
    assert sum(r["lang_pred"] == r["lang"] for r in rows) / len(rows) >= 0.95
    odd = {r["doc_id"]: r["lang_pred"] for r in language_id.identify_documents(spark, f"{folder}/odd").collect()}
    assert [odd[i] for i in (1, 2, 3, 4)] == ["und"] * 4


def test_digits_and_number_forms_are_no_letters():
    model = language_id.LanguageModel(["en"], [], np.zeros((1 << language_id.BITS, 0)), np.zeros(0))
    assert model.predict(["½ ² ③ Ⅷ 7_", "ß", None, ""])[0] == ["und", "en", "und", "und"]


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = collections.Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    seen, dup, lines = set(), 0, 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            lines += 1
            dup += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(repeated), lines


def test_counts_match_brute_force():
    for text in [None, "", "a b c a b c", "a a a a", "x\ny\nx\n\n\n x", "é b ü|# <\x1c>", "a b c d\na b c\na b c d", "a b a b a"]:
        assert quality_rules.measure(text) == brute(text), text


def test_a_text_of_repeated_lines_is_dropped(spark):
    plain = [" ".join(f"w{i}x{k}" + ("\n" if k % 6 == 5 else "") for k in range(60)) for i in range(200)]
    # Nine in ten lines repeat, but less than half of the words lie in them.
    looped = " ".join(f"v{k}" for k in range(60)) + "\na b" * 10
    rows = [(i, t, "en", "web") for i, t in enumerate([*plain, looped])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert [r["doc_id"] for r in quality_rules.judge(docs).where("not kept and not base_failed").collect()] == [200]


def test_training_survives_copies_with_opposite_labels():
    rows = [(np.array([5]), np.array([1.0], np.float32))] * 400
    model = quality_model.train(rows, np.arange(400) % 2)
    assert np.isfinite(model.scores(["a b", None, ""])).all() and np.isfinite(model.weights).all()


def test_targets_share_everything_and_respect_the_cap():
    sizes = {"a": 1000, "b": 10, "c": 1000, None: 500}
    wanted = mixing.targets(sizes)
    assert sum(wanted.values()) == pytest.approx(2510)
    assert wanted["b"] == 30 and wanted["c"] / wanted["a"] == pytest.approx(3) and wanted[None] == pytest.approx(wanted["a"])


def test_mix_treats_documents_without_ids_one_by_one(spark, tmp_path):
    rows = [(None, f"{i} " + "word " * (20 + i % 50), "en", f"s{i % 2}") for i in range(1000)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    found = mixing.mix_documents(spark, str(tmp_path)).groupBy("source", "target").agg({"taken": "sum", "*": "count"}).collect()
    assert len(found) == 2 and all(abs(r["sum(taken)"] - r["target"]) <= 100 and r["count(1)"] == 500 for r in found)


def test_mix_comes_near_its_targets_and_repeats_exactly(spark):
    rows = [(i, f"s{i % 4}" if i % 5 else None, 50 + i % 100) for i in range(4000)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long")
    first = {r["doc_id"]: r for r in mixing.mix(sized).collect()}
    again = {r["doc_id"]: r for r in mixing.mix(sized.repartition(7)).collect()}
    assert {k: r["taken"] for k, r in first.items()} == {k: r["taken"] for k, r in again.items()}
    taken = collections.Counter()
    for r in first.values():
        taken[r["source"]] += r["taken"]
        assert r["taken"] <= 3 * r["size"]
    for r in first.values():
        assert abs(taken[r["source"]] - r["target"]) <= 150
