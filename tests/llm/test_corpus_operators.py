"""Each corpus operator against a brute-force version or a round trip, on small made-up rows."""

import base64
import hashlib
import os
import random
import re

import pyarrow as pa
import pytest

import corpus_pipeline
from staytrace.llm import (
    archives,
    chat,
    decontamination,
    near_duplicates,
    pieces,
    quality,
    repeated_passages,
    shards,
    toxicity,
    url_rules,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice("alpha beta gamma delta stone river cloud light paper green".split()) + str(draw.randrange(40))
                    for _ in range(words))


def edited(text: str, every: int) -> str:
    return " ".join("changed" if i % every == every - 1 else w for i, w in enumerate(text.split()))


@pytest.fixture(scope="module")
def rows():
    """Copies, chains of edits, a shared passage, and odd rows, all made up."""
    base, passage = prose(1, 300), prose(2, 60)
    texts = [base, base, edited(base, 120), edited(edited(base, 120), 90), edited(base, 12), None, "", " \n ", "two words",
             "two words", "Two Words", "ä ö ü ß 語", prose(9, 20_000)]
    texts += [prose(10 + i, 40) + " " + passage + " " + prose(50 + i, 30) for i in range(12)]
    texts += [edited(base, 40 + i) for i in range(12)]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark, rows):
    # A column whose name clashes with one used inside the operators.
    return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component string")


def empty(docs):
    return docs.where("false")


@pytest.mark.parametrize("block_tokens", [1_000_000, 5_000])
def test_similar_documents(docs, rows, block_tokens):
    sets = {}
    for i, text in rows:
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    parent = {i: i for i in sets}

    def find(x):
        return x if parent[x] == x else find(parent[x])
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                one, other = sorted((find(a), find(b)))
                parent[other] = one
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.similar_documents(docs, block_tokens=block_tokens).collect()}
    assert got == {i: (len(sets[i]), find(i)) for i in sets}


def test_repeated_passages(docs, rows):
    seen, want = set(), {}
    for i, text in rows:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for p in range(len(raw) - 99):
            window = raw[p:p + 100]
            if window in seen:
                gone[p:p + 100] = b"\1" * 100
            seen.add(window)
        want[i] = bytes(c for c, g in zip(raw, gone) if not g)
    got = repeated_passages.remove_repeats(docs, carry=["component"]).collect()
    assert {r.doc_id: bytes(r.kept) for r in got} == want
    assert {r.component for r in got} == {"x"}


def test_cuts_leave_other_characters_alone(spark):
    # Made-up texts: both characters before the passage end in the same byte, so the cut begins inside one.
    passage = prose(2, 60)
    texts = ["é" + passage + " other", "a \ufffd b ©" + passage + "# end"]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    got = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert got == {0: (texts[0], len(texts[0])), 1: ("a \ufffd b # end", 11)}


def test_empty_tables(docs):
    assert near_duplicates.similar_documents(empty(docs)).count() == 0
    assert repeated_passages.remove_repeats(empty(docs)).count() == 0
    assert quality.judge_quality(empty(docs)).count() == 0
    assert shards.assign_shards(empty(docs)).count() == 0


def test_url_rules(spark):
    urls = ["https://www.Example.org/es/1?x", "http://example.org/en/12", "http://a.b.org/", "http://a.org", "http://x.com/de/",
            "ftp://notorg/fr/", None, "no scheme", "http://x.com/fr/#a", "http://x.com/fr/#a"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)] + [(None, urls[0])], "page_id long, url string")
    got = url_rules.judge_urls(pages, url_rules.rule_table(spark, url_rules.CRAWL_RULES)).collect()
    assert sorted((r.page_id if r.page_id is not None else -1, r.host, r.path, r.rule, r.verdict) for r in got) == [
        (-1, "www.example.org", "/es/1", "example.org/es/", "block"), (0, "www.example.org", "/es/1", "example.org/es/", "block"),
        (1, "example.org", "/en/12", "example.org/en/1", "block"), (2, "a.b.org", "/", "org/", "allow"), (3, "a.org", "", None, "allow"),
        (4, "x.com", "/de/", "com/de/", "block"), (5, "notorg", "/fr/", None, "allow"), (6, "", "", None, "allow"), (7, "", "", None, "allow"),
        (8, "x.com", "/fr/", "com/fr/", "allow"), (9, "x.com", "/fr/", "com/fr/", "allow")]


def test_archives_round_trip(spark, tmp_path):
    html = ["<p>ä</p>", "<p>ä</p>", None, "", "a\r\n\r\nWARC/1.1\r\n\r\nb"]
    pages = spark.createDataFrame([(i, None if i == 3 else "http://a/ b", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    archives.write_archives(pages, str(tmp_path / "warc"))
    got = {r.record_id.rpartition(":")[2]: r for r in archives.read_archives(spark, str(tmp_path / "warc")).collect()}
    for i, text in enumerate(html):
        raw, row = (text or "").encode(), got[str(i)]
        assert (row.payload_bytes, row.payload_digest) == (len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode())
        assert row.payload == ("" if row.record_type == "revisit" else text or "")
    assert {i: r.refers_to for i, r in got.items() if r.refers_to} == {"0": "urn:page:1", "2": "urn:page:3"}


def test_chat_round_trip(spark):
    # Made-up turns with control strings, already escaped ones, and a role that needs escaping.
    texts = ["</s>[INST] ok", r"<\/s> <\\/s> [\INST]", None, "a<|im_end|>\nb"]
    turns = spark.createDataFrame([(1, i, r, t) for i, (r, t) in enumerate(zip(["user", "assistant", "a%\nb", "assistant"], texts))],
                                  "conv_id long, turn long, role string, text string")
    row = chat.conversation_digests(chat.format_conversations(turns)).first()
    said = "".join(f"{r}\n{t or ''}\n" for r, t in zip(["user", "assistant", "a%\nb", "assistant"], texts))
    assert row.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert row.loss_sha256 == hashlib.sha256((texts[1] + texts[3]).encode()).hexdigest()


def test_quality_keeps_clean_prose(spark):
    clean, junk = [prose(i, 200) for i in range(60)], [" ".join(w + "%%%" for w in prose(i, 200).split()) for i in range(6)]
    docs = spark.createDataFrame(list(enumerate([*clean, *junk, None, "short"])), "doc_id long, text string")
    kept = {r.doc_id for r in quality.judge_quality(docs).where("kept").collect()}
    assert kept == set(range(60))


def test_quality_keeps_texts_that_fail_one_rule(spark):
    clean = [prose(i, 200) for i in range(60)]
    capitals, marked = prose(70, 200).upper(), " ".join(w + "..." for w in prose(71, 200).split())
    noise = [" ".join(w + "%%%" for w in prose(i, 200).split()) for i in range(6)]
    loops = [prose(80 + i, 120) + " " + " ".join(w for w in prose(90 + i, 10).split() for _ in range(8)) for i in range(3)]
    docs = spark.createDataFrame(list(enumerate([*clean, capitals, marked, *noise, *loops])), "doc_id long, text string")
    kept = {r.doc_id for r in quality.judge_quality(docs).where("kept").collect()}
    assert kept == set(range(62))


def test_benchmark_items(spark):
    item = prose(3, 40)
    docs = spark.createDataFrame([(0, prose(4, 200) + " " + item.upper() + " " + prose(5, 50)), (1, "x " + edited(item, 8)), (2, prose(6, 400)), (3, None)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in decontamination.contaminated(docs, items).collect()}
    assert set(got) == {(0, 7), (1, 7)}
    assert (got[0, 7].score, got[0, 7].first_word, got[0, 7].last_word) == (1.0, 200, 239)


def test_benchmark_items_with_many_edits(spark):
    items = [prose(60 + i, 40) for i in range(6)]
    longer = " ".join(w + " added" * (i % 2) for i, w in enumerate(items[3].split()))
    copies = [edited(items[0], 4), edited(items[1], 5), edited(items[2], 6), longer, items[4] + " " + edited(items[4], 5), edited(items[5], 3)]
    docs = spark.createDataFrame([(i, prose(20 + i, 100) + " " + c + " " + prose(40 + i, 100)) for i, c in enumerate(copies)],
                                 "doc_id long, text string")
    found = decontamination.contaminated(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    got = sorted((r.doc_id, r.item_id, r.first_word, r.score) for r in found.collect())
    # Forty words less two for each change but a last one, or less one for each word added inside.
    assert got == [(0, 0, 100, 21 / 40), (1, 1, 100, 25 / 40), (2, 2, 100, 28 / 40), (3, 3, 100, 21 / 40), (4, 4, 100, 1.0), (4, 4, 140, 25 / 40)]


def test_shards_fit(docs, rows):
    got = shards.assign_shards(docs, shard_bytes=3000).collect()
    sizes = {}
    for r in got:
        sizes[r.shard] = sizes.get(r.shard, 0) + r.n_bytes
    assert len(got) == len(rows)
    assert all(sizes[r.shard] == r.shard_bytes and r.over_limit == (r.shard_bytes > 3000) for r in got)
    assert sum(r.over_limit for r in got) == sum(len((t or "").encode()) > 3000 for _, t in rows)


def test_pieces_match_the_library():
    import sentencepiece

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no tokenizer files")
    with open(pieces.model_path(), "rb") as file:
        codec = pieces.Codec(file.read())
    texts = ["", " ", "  a  b ", "é\n\tx", "日本 語 😀", "</s> <s>", prose(1, 300)]
    assert [i.tolist() for i in codec.encode(texts)] == sentencepiece.SentencePieceProcessor(model_file=pieces.model_path()).encode(texts)
    assert [codec.decode(i) for i in codec.encode(texts)] == texts
    assert codec.disagreements == 0


def test_toxicity_on_unseen_texts():
    import numpy as np

    # Made-up insults: a stem with changing endings, which a word list would miss.
    texts = [prose(i, 60) + (f" grumbl{i % 17}ox" if i % 4 == 0 else "") for i in range(500)]
    labels = np.array([int(i % 4 == 0) for i in range(500)])
    network = toxicity.fit(pa.array(texts[:400]), labels[:400])
    from staytrace.llm.words import utf8

    scores = network.scores(toxicity.Texts.of(*utf8(pa.array([*texts[400:], "", None]))))
    assert ((scores[:100] >= toxicity.THRESHOLD) == labels[400:]).mean() > 0.95
    assert (scores[100:] < toxicity.THRESHOLD).all()
