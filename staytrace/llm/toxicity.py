"""Toxicity scores from a small convolutional text classifier.

A word's vector is the sum of hashed embeddings of the word and of its first bytes, so
unseen endings of a known stem still count.  Filters over one, two and three words are
max-pooled over the whole text.  The network is fitted in plain array code on a bounded
sample of labelled texts and then scores all documents where they lie.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staytrace.llm.words import Words, blocks, utf8

THRESHOLD = 0.7
SAMPLE_TEXTS = 3000
SAMPLE_CHARS = 20_000
BUCKETS, WIDTH, FILTERS, SPANS = 1 << 16, 8, 8, (1, 2, 3)
#: Frequent words that tell the languages apart, to choose a threshold from the text alone.
LANGUAGE_WORDS = {
    "en": ("the", "of", "and", "to", "is", "that", "with"),
    "de": ("der", "die", "und", "das", "nicht", "ist", "mit"),
    "fr": ("le", "les", "et", "des", "une", "dans", "pour"),
    "es": ("el", "los", "que", "las", "del", "por", "para"),
}


def _word_hashes(texts: tuple[str, ...]) -> np.ndarray:
    return Words(*utf8(pa.array([" ".join(texts)]))).hashes()


@dataclass
class Texts:
    """Feature ids of all words of some texts; row 0 is padding around each text."""
    ids: np.ndarray
    first: np.ndarray
    language: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> Texts:
        words = Words(data, offsets, lower=True)
        hashes = words.hashes()
        parts = [hashes, *(words.hashes(words.starts, np.minimum(words.ends, words.starts + n)) + np.uint64(n) for n in (4, 5))]
        ids = np.stack([(p >> np.uint64(20)) % np.uint64(BUCKETS - 1) + np.uint64(1) for p in parts], axis=1).astype(np.int32)
        gap = max(SPANS)
        at = words.first[:-1]
        padded = np.insert(ids, np.repeat(at, gap), 0, axis=0)
        owner, rows = words.text_of_word(), len(offsets) - 1
        counts = np.stack([np.bincount(owner[np.isin(hashes, _word_hashes(w))], minlength=rows) for w in LANGUAGE_WORDS.values()])
        padded = np.concatenate([padded, np.zeros((gap, ids.shape[1]), np.int32)])
        return cls(padded, np.append(at + gap * np.arange(rows), len(padded) - gap), counts.argmax(axis=0))


@dataclass
class Network:
    """The fitted weights, and per language the raw score from which a text is toxic."""
    embedding: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    offset: float = 0.0
    known: np.ndarray = field(default_factory=lambda: np.ones(BUCKETS, bool))
    thresholds: np.ndarray = field(default_factory=lambda: np.full(len(LANGUAGE_WORDS), 0.5))

    @classmethod
    def fresh(cls, seed: int = 7) -> Network:
        draw = np.random.default_rng(seed)
        embedding = draw.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32)
        embedding[0] = 0
        return cls(embedding, [draw.normal(0, 0.3, (n, WIDTH, FILTERS)).astype(np.float32) for n in SPANS],
                   np.zeros(len(SPANS) * FILTERS, np.float32), draw.normal(0, 0.3, len(SPANS) * FILTERS).astype(np.float32))

    def start_from(self, ready: list[tuple[Texts, np.ndarray]]) -> None:
        """Begin with what single features say: their cautious log-odds, seen by the first filter.

        Features of fewer than three training texts stay zero, as unseen ones do, so that
        a text's rare words can't be learnt by heart.
        """
        seen, totals = np.zeros((2, BUCKETS)), np.ones(2)
        for texts, labels in ready:
            for a, b, label in zip(texts.first[:-1], texts.first[1:], labels):
                seen[label, np.unique(texts.ids[a:b])] += 1
                totals[label] += 1
        odds = np.log((seen[1] + 0.5) / totals[1]) - np.log((seen[0] + 0.5) / totals[0])
        doubt = np.sqrt(1 / (seen[1] + 0.5) + 1 / (seen[0] + 0.5))
        self.known = seen.sum(axis=0) >= 3
        self.known[0] = False
        self.embedding[~self.known] = 0
        self.embedding[self.known, 0] = np.maximum(0, odds - doubt)[self.known]
        self.filters[0][0, 0, 0], self.output[0], self.bias[0], self.offset = 1, 1, -1, -2

    def pooled(self, texts: Texts) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        """Each filter's largest response per text, all its responses, and the word vectors."""
        vectors = self.embedding[texts.ids[:, 0]]
        for i in range(1, texts.ids.shape[1]):
            vectors = vectors + self.embedding[texts.ids[:, i]]
        responses, peaks = [], []
        for weights in self.filters:
            n = len(weights)
            response = sum(vectors[i:len(vectors) - max(SPANS) + i] @ weights[i] for i in range(n))
            responses.append(response)
            peaks.append(np.maximum.reduceat(response, texts.first[:-1]))
        return np.concatenate(peaks, axis=1), responses, vectors

    def raw(self, texts: Texts) -> np.ndarray:
        hidden = np.maximum(self.pooled(texts)[0] + self.bias, 0)
        return 1 / (1 + np.exp(-np.clip(hidden @ self.output + self.offset, -30, 30)))

    def scores(self, texts: Texts) -> np.ndarray:
        """Raw scores, bent so that each language's threshold lies at ``THRESHOLD``."""
        raw, at = self.raw(texts), self.thresholds[texts.language]
        return np.where(raw < at, THRESHOLD * raw / at, THRESHOLD + (1 - THRESHOLD) * (raw - at) / (1 - at))

    def step(self, texts: Texts, labels: np.ndarray, memory: dict, rate: float) -> None:
        """One step of gradient descent with per-weight rates; only pooled words carry gradients."""
        peaks, responses, vectors = self.pooled(texts)
        hidden = np.maximum(peaks + self.bias, 0)
        error = (1 / (1 + np.exp(-np.clip(hidden @ self.output + self.offset, -30, 30))) - labels) / len(labels)
        back = (error[:, None] * self.output * (hidden > 0)).astype(np.float32)
        rows, changes = [], []
        gradients = {"output": hidden.T @ error, "bias": back.sum(axis=0)}
        for s, weights in enumerate(self.filters):
            own = back[:, s * FILTERS:(s + 1) * FILTERS]
            where = np.stack([responses[s][a:b].argmax(axis=0) + a for a, b in zip(texts.first[:-1], texts.first[1:])])
            gradients[s] = np.stack([np.einsum("bf,bfd->df", own, vectors[where + i]) for i in range(len(weights))])
            for i in range(len(weights)):
                change = (own[:, :, None] * weights[i].T[None]).reshape(-1, WIDTH)
                for part in range(texts.ids.shape[1]):
                    rows.append(texts.ids[(where + i).ravel(), part])
                    changes.append(change)
        for key, gradient in gradients.items():
            target = self.filters[key] if isinstance(key, int) else getattr(self, key)
            memory[key] = memory.get(key, 1e-8) + gradient ** 2
            target -= (rate * gradient / np.sqrt(memory[key])).astype(np.float32)
        self.offset -= rate * float(error.sum())
        rows, inverse = np.unique(np.concatenate(rows), return_inverse=True)
        total = np.zeros((len(rows), WIDTH), np.float32)
        np.add.at(total, inverse, np.concatenate(changes))
        past = memory.setdefault("embedding", np.full(BUCKETS, 1e-8, np.float32))
        past[rows] += (total ** 2).mean(axis=1)
        self.embedding[rows] -= self.known[rows, None] * rate * total / np.sqrt(past[rows])[:, None]


def fit(texts: pa.Array, labels: np.ndarray, passes: int = 12, batch: int = 32) -> Network:
    """Fit on four fifths of the texts; the rest set each language's threshold.

    A threshold lies midway in the widest gap around the cut with the fewest errors.
    """
    network, memory = Network.fresh(), {}
    if not len(labels) or labels.min() == labels.max():
        network.output[:] = 0
        network.offset = 30.0 if len(labels) and labels[0] else -30.0
        return network
    order = np.random.default_rng(1).permutation(len(labels))
    training, held = order[len(order) // 5:], order[:len(order) // 5]
    groups = [training[i:i + batch] for i in range(0, len(training), batch)]
    ready = [(Texts.of(*utf8(texts.take(pa.array(g)))), labels[g]) for g in groups]
    network.start_from(ready)
    for turn in range(passes):
        for i in np.random.default_rng(turn).permutation(len(ready)):
            network.step(*ready[i], memory, 0.05)
    checks = [Texts.of(*utf8(texts.take(pa.array(held[i:i + batch])))) for i in range(0, len(held), batch)]
    if checks:
        raw, language = np.concatenate([network.raw(c) for c in checks]), np.concatenate([c.language for c in checks])
        for k in range(len(LANGUAGE_WORDS)):
            own, truth = raw[language == k], labels[held][language == k]
            if truth.any() and not truth.all():
                cuts = np.unique(np.concatenate([own, [0.02, 0.98]]))
                middles = (cuts[1:] + cuts[:-1]) / 2
                errors = np.array([((own >= m) != truth).sum() for m in middles])
                best = np.flatnonzero(errors == errors.min())
                network.thresholds[k] = np.clip(middles[best[np.diff(cuts)[best].argmax()]], 0.05, 0.95)
    return network


def score_texts(docs: DataFrame, network: Network, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, score`` of every row, from 0 to 1 and toxic from ``THRESHOLD`` on.

    Whole texts are scored; null and empty ones score as a text without any known word.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            for a, b in blocks(offsets, 1 << 19):
                scores = network.scores(Texts.of(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(scores, pa.float64())], ["doc_id", "score"])
    return docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string")).mapInArrow(run, "doc_id long, score double")


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept from training: a third, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS, sample_chars: int = SAMPLE_CHARS) -> Network:
    """Fit on up to ``sample_texts`` texts of each label, of at most ``sample_chars`` characters.

    The sample is the same on every run: it goes by a hash of the id.  Held-out documents,
    null labels and null texts take no part.  The sample is drawn from ids and labels alone, and
    only its own texts leave the scan; of texts that share an id, the first in order counts.
    """
    known = labels.select("doc_id", "toxic").where(F.col("toxic").isin(0, 1) & ~held_out()).distinct()
    texts = docs.select("doc_id", "text").where(F.length("text").between(1, sample_chars))
    chosen = [known.where(F.col("toxic") == value).join(texts.select("doc_id"), "doc_id", "left_semi")
              .orderBy(F.xxhash64("doc_id")).limit(sample_texts) for value in (0, 1)]
    sample = (texts.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
              .orderBy(F.xxhash64("doc_id"), "toxic").select("text", "toxic").toArrow())
    return fit(sample.column("text").combine_chunks(), sample.column("toxic").to_numpy().astype(np.int64))


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score and verdict of every document of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    network = train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_texts(docs, network).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
