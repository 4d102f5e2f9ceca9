"""Tokenising, near duplicates, archives, page text, vector search and the pipeline."""

import gzip
import itertools
import tracemalloc

import numpy as np
import pytest

import corpus_pipeline
from meterlake.llm import byte_pairs, mixing, near_duplicates, page_text, vector_search, web_archive

# Made up for the tests.
TEXTS = [None, "", " ", "a", "It's  two   blanks", "one, two. three...", "x\n\n y\t z", "漢字 and é ß", "5 cats <|endoftext|>", "word " * 50_000, "same", "same"]


def documents(spark, texts):
    rows = [(i if i != 3 else None, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


@pytest.mark.parametrize("shared", [0, 5, 1000])
def test_tokens_equal_those_of_whole_texts(spark, shared):
    content = byte_pairs.rank_file()
    rows = byte_pairs.encode(documents(spark, TEXTS), content, shared).withColumn("decoded", byte_pairs.decode(content)).collect()
    whole = byte_pairs.tokenizer(content)
    want = sorted((str(i if i != 3 else None), whole.encode_ordinary(t or ""), (t or "").encode()) for i, t in enumerate(TEXTS))
    assert sorted((str(r["doc_id"]), r["ids"], bytes(r["decoded"])) for r in rows) == want


def test_no_documents_have_no_tokens(spark):
    assert byte_pairs.digests(documents(spark, []), byte_pairs.rank_file()).count() == 0


def test_near_duplicates_match_all_pairs(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    text = {r["doc_id"]: r["text"] for r in docs.collect()}
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.classify_documents(spark, small_dir).collect()}
    shingles = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} for i, t in text.items() for w in [t.split()]}
    root = {i: i for i in text}
    for a, b in itertools.combinations(sorted(text), 2):
        both = len(shingles[a] & shingles[b])
        if both and both >= 0.8 * len(shingles[a] | shingles[b]):
            low, high = sorted((root[a], root[b]))
            root = {k: low if v == high else v for k, v in root.items()}
    assert found == root


def test_one_document_of_each_class_stays(spark):
    words = [f"w{i}" for i in range(200)]
    near = " ".join(words[:100] + ["other"] + words[101:])
    docs = spark.createDataFrame([(3, " ".join(words), "a"), (2, near, "b"), (9, near, "c"), (4, "alone", "d"), (5, None, "e"), (6, "", "f"), (7, "", "g"), (4, "alone", "d")], "doc_id long, text string, class_id string")
    kept = near_duplicates.one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [2, 4, 5, 6, 7]


def test_unrelated_texts_without_an_id_or_with_the_same_stay(spark):
    rows = [(None, "one text"), (None, "another text"), (None, "a third"), (5, "red"), (5, "blue"), (6, "blue")]
    kept = near_duplicates.one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r["text"] for r in kept.collect()) == sorted({text for _, text in rows})


def test_probability_jaccard_of_plain_sets_is_jaccard():
    a, b = " ".join(map(str, range(104))), " ".join(map(str, range(20, 124)))
    assert near_duplicates.similarity(a, b) == pytest.approx(80 / 120)
    assert near_duplicates.similarity(a, a) == pytest.approx(1) and near_duplicates.similarity(a, "") == 0


PAGES = "page_id long, url string, html string, text string"


def test_archive_round_trip(spark, tmp_path):
    # Made up for the test: repeated, empty and missing payloads.
    pages = [(4, "http://a/x y", "<p>é</p>", ""), (2, None, "<p>é</p>", ""), (3, "u", None, ""), (5, "u", "", ""), (6, "u", "a\r\n\r\nWARC/1.1", "")]
    spark.createDataFrame(pages, PAGES).write.parquet(f"{tmp_path}/pages.parquet")
    rows = {r["page_id"]: r for r in web_archive.archive_pages(spark, str(tmp_path)).collect()}
    assert {k: (r["record_type"], r["refers_to"], r["payload_bytes"]) for k, r in rows.items()} == {
        2: ("response", None, 9), 4: ("revisit", 2, 9), 3: ("response", None, 0), 5: ("revisit", 3, 0), 6: ("response", None, 13),
    }


def test_normalised_archive_has_a_member_per_record(spark, tmp_path):
    data = [web_archive.record(i, None, p, web_archive.payload_digest(p), len(p), None) for i, p in enumerate([b"a" * 3_000_000, b"", b"x"])]
    (tmp_path / "in.warc.gz").write_bytes(gzip.compress(b"".join(data)))
    index = web_archive.normalise(spark.createDataFrame([(f"{tmp_path}/in.warc.gz",)], "path string"), f"{tmp_path}/out").orderBy("offset").collect()
    content = open(index[0]["path"], "rb").read()
    assert [gzip.decompress(content[r["offset"] : r["offset"] + r["length"]]) for r in index] == data
    assert gzip.decompress(content) == b"".join(data)


def test_page_text_drops_what_repeats_or_is_marked(spark):
    # Made up for the test. The plain div with the same notice on every page is told by its repetition only.
    page = lambda i: (
        f"<html><head><title>t</title></head><body><div>Same words</div><nav><li>Menu {i}</ul></nav><article><header><h1>Title {i}</h1></header>"
        f"<p>One &amp;\n <b>two {i}<br>three<p>Next</p><div class='comments'><p>Hi {i}</p></div></article><form>Mail</form><script>x</script>"
    )
    pages = [(i, "http://h/", page(i), "") for i in range(40)] + [(90, None, None, ""), (91, "http://i/", "<p>a</p><p>b", "")]
    text = {r["page_id"]: r["text"] for r in page_text.extract(spark.createDataFrame(pages, PAGES)).collect()}
    assert text[7] == "Title 7\n\nOne & two 7 three\n\nNext" and text[90] == "" and text[91] == "a\n\nb"


@pytest.mark.parametrize("begin", ["<body><p>", "<p>", "<body>", ""])
def test_a_head_without_an_end_tag_ends_where_the_body_begins(begin):
    page = f"<html><head><meta charset=utf-8><title>No</title><style>p {{}}</style><script>x</script>\n{begin}All of it<p>and more"
    assert [text for _, text in page_text.blocks(page)] == ["All of it", "and more"]


def test_names_alone_do_not_cut_the_main_text(spark):
    # Made up for the test.
    page = lambda i: (
        f"<div class='content with-sidebar'><p>One {i}</p></div><div id='search-results'><p>Two {i}</p></div><div class='sidebar'><article>"
        f"<div class='article-header'><h1>Three {i}</h1></div><div class='header'>By {i}</div></article></div><div class='widget'><p>{f'Four {i} ' * 40}</p></div><div class='ad-banner'>Buy {i}</div>"
    )
    pages = spark.createDataFrame([(i, "http://h/", page(i), "") for i in range(30)], PAGES)
    text = {r["page_id"]: r["text"] for r in page_text.extract(pages).collect()}
    assert text[7].split("\n\n") == ["One 7", "Two 7", "Three 7", "By 7", ("Four 7 " * 40).strip()]


def test_unmarked_branches_are_told_by_what_repeats(spark):
    # Made up for the test: no element or class speaks for a role, and the menu's items differ in order only.
    page = lambda i: f"<div class='x'>{''.join(f'<div>Item {(i + k) % 4}</div>' for k in range(4))}</div><div class='y'>{''.join(f'<p>Text {i} {k}</p>' for k in range(1 + i % 5))}</div>"
    pages = spark.createDataFrame([(i, "http://h/", page(i), "") for i in range(60)], PAGES)
    text = {r["page_id"]: r["text"] for r in page_text.extract(pages).collect()}
    assert text[7].split("\n\n") == ["Text 7 0", "Text 7 1", "Text 7 2"] and text[5] == "Text 5 0"


def test_long_varied_text_outweighs_a_name_and_repeated_text_an_article(spark):
    # Made up for the test.
    page = lambda i: f"<div class='sidebar'><p>{f'Story {i} ' * 100}</p></div><article><p>News {i}</p><section>All rights reserved</section></article><div class='comments'><article>I like {i}</article></div>"
    pages = spark.createDataFrame([(i, "http://h/", page(i), "") for i in range(200)], PAGES)
    text = {r["page_id"]: r["text"] for r in page_text.extract(pages).collect()}
    assert text[7].split("\n\n") == [("Story 7 " * 100).strip(), "News 7"]


@pytest.mark.parametrize(
    "page, expected",
    [
        ("<p>One <button>Go</button> two<p>Three", ["One two", "Three"]),
        ("<p>One <button>Go<p>Two<p>Three", ["One", "Two", "Three"]),
        ("<div>One <button>Go</div><p>Two", ["One", "Two"]),
        ("<button><div>Go</div></button><p>One", ["One"]),
        ("<select><option>A<option>B<p>One", ["One"]),
        ("<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> holds", ["So x=2 holds"]),
    ],
)
def test_controls_end_at_the_next_block_and_formulas_stay(page, expected):
    assert [text for _, text in page_text.blocks(page)] == expected


def test_deep_pages_take_memory_in_proportion_to_their_length():
    tracemalloc.start()
    assert len(page_text.blocks("<div>x" * 100_000)) == 100_000
    assert tracemalloc.get_traced_memory()[1] < 200_000_000
    tracemalloc.stop()


def test_search_finds_the_nearest(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(900, 24)).astype(np.float32)
    x[100:160] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000, None), (1020, [0.0] * 24), (1040, [float("nan")] * 24), (1060, [None] * 24)]
    out = vector_search.search(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    found = {}
    for r in sorted(out, key=lambda r: r["rank"]):
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    assert set(found) == set(range(0, 900, 20))
    full = x.astype(float) @ x.astype(float).T
    hits = []
    for q, got in found.items():
        order = [i for i in np.lexsort((np.arange(900), -full[q].round(9))) if i != q][:20]
        hits.append(len(set(order) & set(got)) / 20)
    assert np.mean(hits) >= 0.9 and found[100] == list(range(101, 121))


@pytest.mark.parametrize("n", [10, 21, 45])
def test_few_vectors_still_give_full_lists(spark, n):
    values = np.random.default_rng(n).normal(size=(n, 8)).tolist()
    found = vector_search.search(spark.createDataFrame(list(enumerate(values)), "vec_id long, embedding array<double>")).collect()
    queries = range(0, n, 20)
    assert sorted((r["query_id"], r["rank"]) for r in found) == [(q, i) for q in queries for i in range(1, min(n - 1, 20) + 1)]


def test_pipeline_stages_keep_the_columns(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    n = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.columns == docs.columns, name
        docs = corpus_pipeline.stored(kept, "test")
        n.append(docs.count())
    assert n[0] > n[1] >= n[2] > n[3] > 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs, small_dir).count() == docs.count()


def test_altered_copies_share_the_class_of_their_original(spark):
    words = [f"word{i}" for i in range(200)]
    texts = [list(words) for _ in range(41)]
    for k, text in enumerate(texts[1:]):
        for at in (5 + k, 55 + k, 105 + k):
            text[at] = f"other{k}x{at}"
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    assert near_duplicates.similarity(rows[0][1], rows[1][1]) >= 0.8 > near_duplicates.similarity(rows[1][1], rows[30][1])
    found = near_duplicates.classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["class_id"] for r in found.collect()} == {0}


def test_a_lone_link_in_a_large_group_is_found(spark):
    # Made up for the test: altered copies without their original. Only the last two are similar enough.
    words = [f"word{i}" for i in range(600)]

    def altered(text, times, name, rng):
        text = list(text)
        for at in rng.choice(np.arange(5, 595, 5), times, replace=False):
            text[at] = f"other{name}x{at}"
        return text

    rng, own = np.random.default_rng(5), np.random.default_rng(108)
    texts = [altered(words, 10, k, rng) for k in range(1000)]
    texts.append(altered(words, 10, "a", own))
    texts.append(altered(texts[-1], 12, "b", own))
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    assert near_duplicates.similarity(rows[-2][1], rows[-1][1]) >= 0.8
    found = near_duplicates.classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["first_id"] for r in found if r["class_id"] == 1000} == {1000, 1001}


def test_links_connect_what_all_pairs_connect():
    rng = np.random.default_rng(6)
    texts = [" ".join(f"w{i if rng.random() > 0.02 else rng.integers(1000, 9999)}" for i in range(60 + k % 7)) for k in range(80)]
    pairs = list(itertools.combinations(range(80), 2))
    alike = near_duplicates.similarities([texts[a] for a, _ in pairs], [texts[b] for _, b in pairs]) >= 0.8

    def groups(links):
        of = list(range(80))
        for a, b in links:
            of = [of[a] if x == of[b] else x for x in of]
        return {frozenset(i for i in range(80) if of[i] == x) for x in of}

    want = groups([p for p, yes in zip(pairs, alike) if yes])
    found = near_duplicates.joining(texts, np.arange(80), np.zeros(80), np.zeros((80, 0)), 0.8)
    assert 1 < len(want) < 80 and groups(found) == want and len(found) == 80 - len(want)


def test_no_texts_have_no_classes(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, " ")], "doc_id long, text string")
    assert near_duplicates.classes(docs).count() == 0
    assert near_duplicates.classes(docs.limit(0)).count() == 0
    assert near_duplicates.one_of_each(docs).count() == 3


def test_a_source_without_words_takes_nothing(spark):
    rows = [(1, None, "a"), (2, "", "a"), (3, "one two", "b"), (4, "three", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sized = lambda df: df.withColumn("size", mixing.words_in("text"))
    found = {r["doc_id"]: r for r in mixing.mix(sized(docs)).collect()}
    assert len(found) == 4 and found[1]["taken"] == found[2]["taken"] == 0 and found[1]["target"] == 0 and found[3]["taken"] > 0
    assert {r["taken"] for r in mixing.mix(sized(docs.where("source = 'a'"))).collect()} == {0}
    assert mixing.mix(sized(docs.limit(0))).count() == 0


def test_sources_come_near_their_targets(spark, medium_dir):
    docs = mixing.mix_documents(spark, medium_dir).collect()
    taken, target = {}, {r["source"]: r["target"] for r in docs}
    for r in docs:
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
        assert r["taken"] in {r["size"] * k for k in range(mixing.PASSES + 1)}
    assert all(abs(taken[s] / target[s] - 1) < 0.05 for s in target)
    assert abs(sum(taken.values()) / sum(r["size"] for r in docs) - 1) < 0.02


def test_texts_without_blanks_are_not_shared_whole(spark):
    texts = ["".join(chr(0x4E00 + (i * 37 + k * k) % 5000) for k in range(3000)) for i in range(20)] + ["x" * 5000, "a b " * 50]
    content = byte_pairs.rank_file()
    _, shared, _ = byte_pairs.frequent(byte_pairs.encoded_words(documents(spark, texts), content))
    assert max(map(len, shared)) <= byte_pairs.LONGEST_SHARED
    whole = byte_pairs.tokenizer(content)
    assert {tuple(r["ids"]) for r in byte_pairs.encode(documents(spark, texts), content).collect()} == {tuple(whole.encode_ordinary(t)) for t in texts}
