"""Secrets in texts: credentials of known form, and random strings.

Passwords, access keys and long hexadecimal strings are found by their form.  Other secrets
have no form but are random, and a vocabulary learnt from ordinary text can't compress random
strings: they take a token for every one or two characters, where words and names take far
fewer.  Digests and identifiers look as random without being secret and are left out first.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How the vocabulary's texts were split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A string is random below so many characters a token.
MIN_EFFICIENCY = 2.0

ASSIGNED = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = re.compile("AKIA[A-Z0-9]{16,}")
HEX = re.compile("(?<![0-9a-f])[0-9a-f]{24,}")
LONG_STRING = re.compile("(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}={0,2}")
#: Lengths of MD5, SHA-1 and the SHA-2 digests in hexadecimal.
DIGEST_LENGTHS = (32, 40, 56, 64, 96, 128)
#: Dashed UUIDs, and digests written with the name of their algorithm.
IDENTIFIER = re.compile(r"(?ai:[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}|(md5|sha1|sha256|sha384|sha512)[-_].*)")


@lru_cache(maxsize=1)
def _vocabulary(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines())
    return tiktoken.Encoding("secrets", pat_str=SPLIT, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})


def _known(text: str) -> bool:
    """Whether a string is a digest or an identifier by its form."""
    return bool(IDENTIFIER.fullmatch(text)) or len(text) in DIGEST_LENGTHS and not re.search("[^0-9a-fA-F]", text)


def secret_spans(text: str, vocabulary: tiktoken.Encoding, min_efficiency: float = MIN_EFFICIENCY) -> list[tuple[int, int, int]]:
    """``start, rank of kind, end`` of every secret in a text, in order; a random string that
    overlaps one of known form is not reported again."""
    found = []
    # Most texts name no credential, and a search for plain words is much faster than the pattern.
    small = text.lower()
    if any(word in small for word in ("passw", "secret", "token", "api_key", "apikey")):
        found += [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if m.end() - m.start(1) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known = [(a, b) for a, _, b in found]
    for m in LONG_STRING.finditer(text):
        start, end = m.span()
        if not _known(m.group()) and not any(a < end and start < b for a, b in known):
            if end - start < min_efficiency * len(vocabulary.encode_ordinary(m.group())):
                found.append((start, 3, end))
    return sorted(found)


def find_secrets(docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text",
                 min_efficiency: float = MIN_EFFICIENCY) -> DataFrame:
    """``doc_id, spans`` of every row, where ``spans`` lists ``kind, start, end`` in characters.

    Whole texts are searched, one at a time.  Null and empty texts have no spans; repeated ids keep
    their rows; other columns are ignored.
    """
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(ranks.value)
        for batch in batches:
            rows = [[{"kind": KINDS[kind], "start": a, "end": b} for a, kind, b in secret_spans(text.as_py() or "", vocabulary, min_efficiency)]
                    for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(span))], ["doc_id", "spans"])
    return docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string")).mapInArrow(
        run, "doc_id long, spans array<struct<kind:string,start:int,end:int>>")


def ranks_path() -> str:
    """The vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def secrets_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document of ``folder``: their number by kind, and all spans as text."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"), ranks_path())

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    def written(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    of_known_form = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", *[number(kind).alias(f"n_{kind}") for kind in KINDS],
                        F.sha2(written(of_known_form), 256).alias("base_sha256"), written("spans").alias("spans"))
