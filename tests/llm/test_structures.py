"""Periodic runs, address rules and manifests against plain versions of the same definitions."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from meterlake.llm import manifest, periodic_runs, url_rules


def plain_runs(words):
    """All runs by comparing every word with the one a period later, for every period."""
    found = {}
    for q in range(1, len(words) // periodic_runs.REPEATS + 1):
        start = None
        for i in range(len(words) - q + 1):
            same = i + q < len(words) and words[i] == words[i + q]
            if same and start is None:
                start = i
            if not same and start is not None:
                length, begin, start = i + q - start, start, None
                if length >= max(periodic_runs.SHORTEST, periodic_runs.REPEATS * q):
                    found.setdefault((begin, length), q)
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def looping(rng):
    words = [rng.randrange(rng.choice([1, 2, 3, 5, 30])) for _ in range(rng.randrange(90))]
    for _ in range(rng.randrange(4) if words else 0):
        start, period = rng.randrange(len(words)), rng.randrange(1, 12)
        for i in range(start + period, min(len(words), start + rng.randrange(80))):
            words[i] = words[i - period]
    return words


def test_runs_equal_those_of_all_comparisons():
    rng = random.Random(4)
    for _ in range(1500):
        words = looping(rng)
        assert periodic_runs.find_runs(words) == plain_runs(words)
        if words:
            # The grammar alone finds them too, without the cuts at rare pairs.
            assert sorted(periodic_runs.Grammar(words).runs()) == sorted(plain_runs(words))


def test_long_texts_are_searched_whole():
    far = [str(i) for i in range(60_000)] + [str(i % 7001) for i in range(40_000)] + ["end"]
    assert periodic_runs.find_runs(far) == [(60_000, 40_000, 7001)]
    assert periodic_runs.find_runs(["x"] * 100_000) == [(0, 100_000, 1)]


def test_run_report_of_odd_texts(spark):
    loop = "a b " * 4
    rows = [(1, None, 0), (2, " \n", 0), (3, "x" + " la\tla" * 3 + "\u00a0z", 0), (None, loop, 0), (None, loop, 0), (4, "one two", 0)]
    found = {r["doc_id"]: r for r in periodic_runs.run_report(spark.createDataFrame(rows, "doc_id long, text string, periodic int")).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert [found[i]["n_runs"] for i in (1, 2, 3, None, 4)] == [0, 0, 0, 1, 0]
    assert found[1]["start"] is None and found[1]["exponent_milli"] is None and found[1]["runs_sha256"] == found[1]["collapsed_sha256"] == digest("")
    assert found[None][2:] == (0, 8, 2, 4000, digest("0,8,2\n"), digest("a b"))
    assert found[4]["collapsed_sha256"] == digest("one two")


def test_no_documents_have_no_runs(spark):
    assert periodic_runs.run_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def plain_fit(pattern, address):
    parts = re.split(r"(\*\*|\*)", pattern)
    return re.fullmatch("".join({"**": ".*", "*": "[^/]*"}.get(p, re.escape(p)) for p in parts), address, re.DOTALL) is not None


def test_patterns_fit_what_expressions_fit():
    rng = random.Random(2)
    draw = lambda letters, n: "".join(rng.choice(letters) for _ in range(rng.randrange(n)))
    for _ in range(300):
        patterns = [draw("ab/**.", 9) for _ in range(rng.randrange(1, 40))]
        automaton = url_rules.Automaton(patterns)
        for _ in range(20):
            address = draw("ab/.é", 9)
            fits = [k for k, p in enumerate(patterns) if plain_fit(p, address)]
            assert automaton.last(address) == (fits[-1] if fits else None), (patterns, address)


def test_site_rules_come_before_patterns(spark):
    # Made-up addresses.
    want = {
        "http://Shop.example.NET/en/1?a#b": ("shop.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net": ("notexample.net", "", None, "allow"),
        "https://casino.example.org/fr/": ("casino.example.org", "/fr/", "org/fr/", "allow"),
        "https://casino.example.org?x=/fr/": ("casino.example.org", "", None, "block"),
        "http://a.com/x.net/en/casino": ("a.com", "/x.net/en/casino", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "x://y\n://" + "z" * 100_000: ("y\n:", "//" + "z" * 100_000, None, "allow"),
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
    }
    rows = [(url, 1) for url in [*want, None]]
    found = url_rules.judge(spark.createDataFrame(rows, "url string, verdict int")).collect()
    assert len(found) == len(rows) and all(tuple(r["address"]) == want[r["url"]] and r["verdict"] == 1 for r in found)
    assert url_rules.judge(spark.createDataFrame([], "url string")).count() == 0


def plain_tree(digests):
    """The top digest and each leaf's proof, by merging whole levels."""
    at, proofs = list(range(len(digests))), [[] for _ in digests]
    while len(digests) > 1:
        for leaf, k in enumerate(at):
            first = k - k % manifest.FAN
            run = digests[first : first + manifest.FAN]
            proofs[leaf].append((k - first, "".join(run[: k - first] + run[k - first + 1 :])))
            at[leaf] = k // manifest.FAN
        digests = [manifest.joined(digests[i : i + manifest.FAN]) for i in range(0, len(digests), manifest.FAN)]
    return digests[0], proofs


@pytest.mark.parametrize("levels", [1, 4])
def test_manifest_equals_that_of_whole_levels(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    sizes = {None: 1, "de": 9, "en": 150, "fr": 64, "é": 2}
    rows = [(part, i // 2 if part == "en" else i, f"text {i // 2}") for part, n in sizes.items() for i in range(n)]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "lang string, doc_id int, text string").withColumn("leaf", manifest.row_digest("lang", "doc_id", "text"))
    found = manifest.sealed(docs, "lang", ["doc_id"]).withColumn("folded", manifest.folded(F.col("leaf"), F.col("proof"))).collect()
    leaves = {part: [] for part in sizes}
    for r in sorted(found, key=lambda r: (r["doc_id"], r["leaf"])):
        leaves[r["lang"]].append(r["leaf"])
    tops, proofs = zip(*[plain_tree(leaves[part]) for part in sizes])
    root, above = plain_tree(list(tops))
    want = [(part, leaf, top, root, proof + up) for part, top, below, up in zip(sizes, tops, proofs, above) for leaf, proof in zip(leaves[part], below)]
    assert sorted(map(repr, want)) == sorted(repr((r["lang"], r["leaf"], r["subroot"], r["root"], [tuple(s) for s in r["proof"]])) for r in found)
    assert {r["folded"] for r in found} == {root}


def test_manifest_tells_missing_from_empty_values(spark):
    rows = spark.createDataFrame([(None, "é"), ("", "é"), ("2:é", None)], "a string, b string")
    digests = {r[0] for r in rows.select(manifest.row_digest("a", "b")).collect()}
    assert digests == {hashlib.sha256(t.encode()).hexdigest() for t in ("-2:é", "0:2:é", "4:2:é-")}


def test_an_empty_table_has_no_manifest(spark):
    none = spark.createDataFrame([], "lang string, doc_id int, leaf string")
    assert manifest.sealed(none, "lang", ["doc_id"]).count() == 0
