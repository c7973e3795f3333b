"""Odd rows in corpus operators: repeated ids, missing ids, clashing columns, very long texts."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from staytrace.llm import archives, near_duplicates, pieces, quality, repeated_passages, url_rules, words
from staytrace.llm.words import Words, utf8
from tests.llm.test_corpus_operators import WORD, edited, prose

needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")


def test_both_texts_of_a_repeated_id_keep_their_links(spark):
    one, other = prose(1, 200), prose(2, 200)
    rows = [(5, one), (5, other), (7, edited(one, 120)), (8, edited(other, 120)), (9, prose(3, 200))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.similar_documents(docs).collect()}
    assert got == {5: 5, 7: 5, 8: 5, 9: 9}


def test_pages_without_an_id_are_written_once(spark, tmp_path):
    pages = spark.createDataFrame([(None, "http://a/", "same"), (None, "http://b/", "same"), (3, "http://c/", "same"), (None, "u", "own")],
                                  "page_id long, url string, html string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        archives.write_archives(pages, str(tmp_path / "warc"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = archives.read_archives(spark, str(tmp_path / "warc")).collect()
    assert sorted((r.record_type, r.payload) for r in got) == [("response", "own"), ("response", "same"), ("revisit", ""), ("revisit", "")]


def test_rules_without_a_path_stop_at_their_host(spark):
    urls = ["http://organic/x", "http://org", "http://a.org/x", "http://org.com/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = url_rules.judge_urls(pages, url_rules.rule_table(spark, [("org", "", "block"), ("a.org", "/x", "allow")])).collect()
    assert {r.page_id: (r.rule, r.verdict) for r in got} == {0: (None, "allow"), 1: ("org", "block"), 2: ("a.org/x", "allow"), 3: (None, "allow")}


def test_urls_equal_brute_force(spark):
    draw = random.Random(1)
    hosts, paths = ["org", "a.org", "b.a.org", "xorg", "com", "a.com", ""], ["", "/", "/a", "/a/b", "/ab", "/b"]
    rules = {(h, p): draw.choice(["allow", "block"]) for h in hosts[:6] for p in paths if draw.random() < 0.4}
    urls = [f"http://{h}{p}{draw.choice(['', '?q=/a', '#/a'])}" for h in hosts for p in paths]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    table = url_rules.rule_table(spark, [(h, p, v) for (h, p), v in rules.items()])
    for r in url_rules.judge_urls(pages, table).collect():
        fits = [(len(h + p), len(h), h + p, v) for (h, p), v in rules.items() if (r.host == h or r.host.endswith("." + h)) and r.path.startswith(p)]
        assert (r.rule, r.verdict) == (max(fits)[2:] if fits else (None, "allow"))


def test_quality_counts_equal_brute_force(spark):
    draw = random.Random(3)
    pieces_ = ["a", "b", "#", "é$", "Ab", "c&d", "語", "\n", "\n", "\t", " \x0b", "a b\n", "a a a"]
    texts = [None, "", "\n", " "] + [draw.choice(["", " "]).join(draw.choices(pieces_, k=draw.randrange(90))) for _ in range(200)]
    for r in quality.judge_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        text = texts[r.doc_id] or ""
        own = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        triples = Counter(zip(own, own[1:], own[2:]))
        covered = {i + k for i, t in enumerate(zip(own, own[1:], own[2:])) if triples[t] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(own), sum(map(len, own)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(own) < 50 or 100 * len(covered) > 50 * len(own))


def test_hashes_of_long_texts_do_not_depend_on_pieces(monkeypatch):
    text = " ".join(["w" * 5000, "é\n", *prose(1, 3000).split(), "x" * 9000, "end"])
    whole = Words(*utf8(pa.array([text, "b c"])))
    expected = whole.hashes(), whole.hashes(whole.starts, np.minimum(whole.ends, whole.starts + 4))
    monkeypatch.setattr(words, "BLOCK_BYTES", 700)
    cut = Words(*utf8(pa.array([text, "b c"])))
    assert (cut.hashes() == expected[0]).all()
    assert (cut.hashes(cut.starts, np.minimum(cut.ends, cut.starts + 4)) == expected[1]).all()


def test_repeats_in_long_texts_do_not_depend_on_pieces(monkeypatch):
    passage = prose(2, 60)
    text = pa.array([prose(1, 400) + passage + prose(3, 300) + passage + prose(4, 100), passage])
    batch = pa.RecordBatch.from_arrays([pa.array([1, 2]), pa.array([0, 0], pa.int32()), text], ["id", "sum", "text"])

    def windows():
        places = defaultdict(set)
        for b in repeated_passages._entries(100)(iter([batch])):
            for id_, digit, spot in zip(*(b.column(c).to_pylist() for c in ("id", "digit", "spot"))):
                first = (spot >> 24) - (spot >> 12 & 4095)
                places[id_, digit].update(range(first, first + (spot & 4095) + 1))
        return places
    whole = windows()
    assert sum(map(len, whole.values())) == sum(len(t.as_py()) - 99 for t in text)
    monkeypatch.setattr(repeated_passages, "PIECE_BYTES", 500)
    assert windows() == whole


@needs_tokenizers
def test_encoding_of_odd_tables(spark):
    texts = ["plain  text ", None, "", " ", "has ▁ in it", "日本 é 😀"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)] + [(0, "again", 1)], "doc_id long, text string, ids long")
    got = sorted((r.doc_id, r.n_tokens, r.restored) for r in pieces.encode_texts(docs, pieces.model_path()).collect())
    assert [g[2] for g in got] == [True, True, True, True, True, False, True] and [g[1] for g in got if g[0] in (1, 2)] == [0, 0]
    assert pieces.encode_texts(docs.limit(0), pieces.model_path()).collect() == []


@pytest.fixture(scope="module")
def crawl(spark, tmp_path_factory):
    """Made-up documents with more columns than usual, some named as the stages name their own."""
    folder = str(tmp_path_factory.mktemp("crawl"))
    item, passage = prose(60, 40), prose(61, 60)
    texts = {0: prose(1, 300), 1: prose(1, 300), 2: edited(prose(1, 300), 120), 3: prose(3, 200) + " " + passage, 4: prose(4, 200) + " " + passage,
             5: prose(5, 200) + " " + item, 6: None, 7: ""}
    texts |= {100 + i: prose(100 + i, 60) + (" grumblox" if i % 4 == 0 else "") for i in range(200)}
    rows = [(i, t, "en", "web", len(t or ""), "u", "c", 1) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, url string, component string, sum int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(100 + i, 1, int(i % 4 == 0)) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_of_the_pipeline(spark, crawl):
    docs = spark.read.parquet(f"{crawl}/documents.parquet")
    ids = {r.doc_id for r in docs.collect()}

    def after(stage):
        kept = stage(spark, docs, crawl)
        assert kept.columns == docs.columns
        return {r.doc_id: r for r in kept.collect()}
    toxic = {100 + i for i in range(0, 200, 4)}
    assert len(toxic ^ (ids - set(after(corpus_pipeline.drop_toxic)))) <= 3
    assert ids - set(after(corpus_pipeline.keep_one_of_each_copy)) == {1, 2}
    cut = after(corpus_pipeline.cut_repeated_passages)
    assert set(cut) == ids and cut[3].n_chars > cut[4].n_chars and (cut[4].url, cut[4].sum) == ("u", 1)
    assert ids - set(after(corpus_pipeline.drop_contaminated)) == {5}


@needs_tokenizers
def test_whole_pipeline(spark, crawl):
    got = {r.doc_id for r in corpus_pipeline.run(spark, crawl).collect()}
    assert {0, 3, 4, 6, 7} <= got and not {1, 2, 5} & got


@needs_tokenizers
def test_disagreements_are_counted_and_settled(monkeypatch):
    with open(pieces.model_path(), "rb") as file:
        codec = pieces.Codec(file.read())
    texts = [prose(1, 80), "one  two ", prose(2, 70)]
    expected = codec.check.encode(texts)
    backend = codec.tokenizer

    class Wrong:
        """A tokenizer that gets every text with the word stone wrong."""

        def encode_batch_fast(self, batch, **options):
            return backend.encode_batch_fast([t.replace("stone", "stony") for t in batch], **options)

        def __getattr__(self, name):
            return getattr(backend, name)
    codec.tokenizer = Wrong()
    assert [i.tolist() for i in codec.encode(texts)] == expected
    assert codec.disagreements == len({w for t in texts for w in t.split() if "stone" in w})
