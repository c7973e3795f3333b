"""SentencePiece encoding and decoding, on the tokenizers library.

The model file gives the pieces, scores, normaliser flags and byte fallback, from which an
equal tokenizer is built, which gives the ids and turns them back into text.  No piece crosses
from a character to a following space marker, so texts fall into segments that encode alone;
each distinct segment of a task is encoded and decoded once, in multithreaded batches, and its
ids are checked against the SentencePiece library.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer, decoders, models, normalizers

MARK = "▁"
SEGMENT = re.compile(f"{MARK}+[^{MARK}]*")
MODEL_FILE = "piece_bpe_32k.model"
KEPT_SEGMENTS = 100_000
BATCH_SEGMENTS = 5_000
GROUPED_SEGMENTS, BATCH_GROUPS = 32, 500
_NORMAL, _UNIGRAM = 1, 1


def build_tokenizer(model: bytes) -> Tokenizer:
    """A tokenizer equal to a SentencePiece model of unigram or BPE type."""
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    trainer, normalizer = proto.trainer_spec, proto.normalizer_spec
    if trainer.model_type == _UNIGRAM:
        backend = models.Unigram([(p.piece, p.score) for p in proto.pieces], trainer.unk_id, trainer.byte_fallback)
    else:
        ids = {p.piece: i for i, p in enumerate(proto.pieces)}
        known = {p.piece for p in proto.pieces if p.type == _NORMAL}
        ranked = sorted((p for p in proto.pieces if p.type == _NORMAL and len(p.piece) > 1), key=lambda p: -p.score)
        merges = [(p.piece[:i], p.piece[i:]) for p in ranked for i in range(1, len(p.piece)) if p.piece[:i] in known and p.piece[i:] in known]
        backend = models.BPE(ids, merges, unk_token=proto.pieces[trainer.unk_id].piece, fuse_unk=True, byte_fallback=trainer.byte_fallback)
    steps = [normalizers.Precompiled(normalizer.precompiled_charsmap)] if normalizer.precompiled_charsmap else []
    if normalizer.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(" {2,}", " ")]
    if normalizer.add_dummy_prefix:
        steps.append(normalizers.Prepend(MARK))
    tokenizer = Tokenizer(backend)
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
    tokenizer.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(), decoders.Strip(" ", 1, 0)])
    return tokenizer


class Codec:
    """Encodes and decodes texts with the rebuilt tokenizer.

    A segment that the SentencePiece library encodes otherwise is counted and gets that
    library's ids.
    """

    def __init__(self, model: bytes):
        self.tokenizer = build_tokenizer(model)
        self.check = sentencepiece.SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        spec = proto.normalizer_spec
        self.splits = (spec.add_dummy_prefix and not spec.remove_extra_whitespaces and not spec.precompiled_charsmap
                       and not any(re.search(f"[^{MARK}]{MARK}", p.piece) for p in proto.pieces))
        self.begins = np.array([p.piece.startswith(MARK) for p in proto.pieces])
        self.disagreements = 0
        self._forget()

    def _encode(self, texts: list[str]) -> list[list[int]]:
        found = []
        for start in range(0, len(texts), BATCH_SEGMENTS):
            part = texts[start:start + BATCH_SEGMENTS]
            ours = [e.ids for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
            theirs = self.check.encode(part)
            self.disagreements += sum(a != b for a, b in zip(ours, theirs))
            found += [a if a == b else b for a, b in zip(ours, theirs)]
        return found

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if not self.splits:
            return [np.array(ids, np.int32) for ids in self._encode(texts)]
        if len(self.segments) > KEPT_SEGMENTS:
            self._forget()
        parts = self._segments(texts)
        self._learn(list({s for own in parts for s in own if s not in self.segments}))
        return [np.frombuffer(b"".join([self.segments[s] for s in own]), np.int32) for own in parts]

    def _learn(self, new: list[str]) -> None:
        """Encode segments not met before, many in one text, which gives the same pieces.

        A group is encoded segment by segment only if the libraries disagree on it, or if its
        pieces don't give it back.
        """
        single = [s for s in new if " " in s]
        plain = [s for s in new if " " not in s]
        groups = [plain[k:k + GROUPED_SEGMENTS] for k in range(0, len(plain), GROUPED_SEGMENTS)]
        for start in range(0, len(groups), BATCH_GROUPS):
            part = groups[start:start + BATCH_GROUPS]
            texts = [" ".join(group) for group in part]
            ours = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            back = self.tokenizer.decode_batch(ours, skip_special_tokens=False)
            for group, text, one, other, restored in zip(part, texts, ours, self.check.encode(texts), back):
                ids = np.array(one, np.int32)
                begins = np.flatnonzero(self.begins[ids]) * ids.itemsize
                if one != other or text != restored or len(begins) != len(group):
                    single += group
                    continue
                raw, ends = ids.tobytes(), [*begins[1:].tolist(), ids.nbytes]
                self.segments.update(zip(group, [raw[a:b] for a, b in zip(begins.tolist(), ends)]))
        ids = self._encode(single)
        self.segments.update(zip(single, (array("i", i).tobytes() for i in ids)))
        self.lost.update(s for s, back in zip(single, self.tokenizer.decode_batch(ids, skip_special_tokens=False)) if s != back)

    def _forget(self) -> None:
        # The segment of a last space is a lone marker.  As a text of its own it would be empty.
        self.segments = {"": array("i", [self.check.piece_to_id(MARK)]).tobytes()}
        self.lost: set[str] = set()

    def _segments(self, texts: list[str]) -> list[list[str]]:
        """The texts' segments, without the marker that each begins with."""
        found = []
        for t in texts:
            if t and (MARK in t or "  " in t or t[0] == " " or t[-1] == " "):
                found.append([s[1:].replace(MARK, " ") for s in SEGMENT.findall(MARK + t.replace(" ", MARK))])
            else:
                found.append(t.split(" ") if t else [])
        return found

    def decode(self, ids: np.ndarray) -> str:
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)

    def restores(self, texts: list[str], ids: list[np.ndarray]) -> list[bool]:
        """Whether decoding gives each text back, told from its segments where texts have them."""
        if not self.splits:
            return [self.decode(i) == t for i, t in zip(ids, texts)]
        lost = [any(s in self.lost for s in own) for own in self._segments(texts)] if self.lost else [False] * len(texts)
        return [MARK not in t and not bad for t, bad in zip(texts, lost)]


@lru_cache(maxsize=1)
def _codec(model: bytes) -> Codec:
    """The codec of a Python worker, which the tasks that run in it one after another share."""
    return Codec(model)


def encode_texts(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, ids, n_tokens, restored, disagreements`` of every row.

    ``restored`` says whether decoding gives the text back; only texts that hold the space
    marker itself do not.  ``disagreements`` counts segments first met in the row's batch whose
    ids differed between the libraries.  Null and empty texts have no tokens.  Other columns
    are ignored.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [t or "" for t in part.column(1).to_pylist()]
                codec.disagreements = 0
                ids = codec.encode(texts)
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(ends, np.concatenate(ids)), pa.array(np.diff(ends).astype(np.int64)),
                     pa.array(codec.restores(texts, ids)), pa.array([codec.disagreements] * len(ids), pa.int64())],
                    ["doc_id", "ids", "n_tokens", "restored", "disagreements"])
    return docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string")).mapInArrow(
        run, "doc_id long, ids array<int>, n_tokens long, restored boolean, disagreements long")


def model_path() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of every document of ``folder``."""
    return encode_texts(spark.read.parquet(f"{folder}/documents.parquet"), model_path())
