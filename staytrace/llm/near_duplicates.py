"""Exact n-gram Jaccard join of documents, through a token-group matrix.

Texts are sets of distinct word shingles.  Similar sets are put into groups, the matrix
holds which tokens occur in which group, and a set visits only the groups whose token
union covers enough of it.  Only visited groups are opened and compared set by set:

1. Equal sets collapse into one node.  Of each set the lowest token hashes are kept, a
   uniform sample of its tokens that similar sets share.
2. Nodes with the same lowest shared token are compared first, which joins most copies
   into classes.  Each class is a group; nodes left alone group by that token.
3. Counting a node's low tokens in the union of another group bounds its overlap with the
   members.  Tokens of very many groups tell nothing apart; they count as present, and
   only nodes made mostly of such tokens look them up, among groups of the same sort.
4. Only groups that pass the bound are opened, the larger of two for the members of the
   smaller.  Sets already in one class are never compared again, however many they are.

Groups are compared in blocks of bounded size with exact set overlaps.  Where a group
needs several blocks, its most typical members join each of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staytrace.llm.components import components
from staytrace.llm.words import Words, blocks, shingle_sets, utf8
from staytrace.sources.sinks import materialize

SHINGLE_WORDS = 5
SIMILARITY = 80
LOW_TOKENS = 32
COMMON_GROUPS = 64
BLOCK_TOKENS = 1_000_000
HUBS = 8


def _sketch(size: int):
    """Per document: its set's size, a 128-bit digest of the set and its lowest tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            counts, digests, lows = [], [], []
            for a, b in blocks(offsets):
                words = Words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], lower=True)
                for tokens in shingle_sets(words, size):
                    counts.append(len(tokens))
                    digests.append((tokens.sum(dtype=np.uint64), np.bitwise_xor.reduce(tokens * (tokens | np.uint64(1)))
                                    if len(tokens) else np.uint64(0)))
                    lows.append(tokens[:LOW_TOKENS])
            digest = np.array(digests, np.uint64).reshape(-1, 2).view(np.int64)
            ends = np.cumsum([0, *map(len, lows)]).astype(np.int32)
            values = np.concatenate([*lows, np.empty(0, np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(digest[:, 0]), pa.array(digest[:, 1]),
                 pa.ListArray.from_arrays(ends, values)], ["doc_id", "n_shingles", "set_a", "set_b", "low"])
    return run


def _sets(size: int):
    """Per document and visited block, the whole token set as bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            visits = batch.column(2)
            for a, b in blocks(offsets):
                words = Words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], lower=True)
                sets = pa.array([tokens.tobytes() for tokens in shingle_sets(words, size)], pa.binary())
                own = visits.slice(a, b - a)
                rows = own.value_parent_indices()
                places = own.flatten()
                yield pa.RecordBatch.from_arrays(
                    [places.field("grp"), places.field("block"), batch.column(0).slice(a, b - a).take(rows),
                     sets.take(rows)], ["grp", "block", "node", "tokens"])
    return run


def _link_block(similarity: int):
    """Link the similar sets of one block, as stars around the smallest id of each class.

    A class grows from one set by adding all sets similar to any member, so sets already
    in it are never compared with each other.
    """
    def run(table: pa.Table) -> pa.Table:
        # A node that visits its own block comes twice; an id with several texts has a set for each.
        rows = sorted(set(zip(table.column("node").to_pylist(), table.column("tokens").to_pylist())))
        nodes = np.array([node for node, _ in rows])
        sets = [np.frombuffer(tokens, np.uint64) for _, tokens in rows]
        sizes = np.array([len(s) for s in sets])
        vocabulary, ids = np.unique(np.concatenate(sets), return_inverse=True)
        ids = np.split(ids, np.cumsum(sizes)[:-1])
        marked = np.zeros(len(vocabulary), bool)
        left = np.argsort(sizes, kind="stable")
        flat, starts = np.concatenate([ids[i] for i in left]), np.cumsum(sizes[left]) - sizes[left]
        free = np.ones(len(nodes), bool)
        pairs: list[tuple[int, int]] = []
        for root in range(len(nodes)):
            if not free[root]:
                continue
            free[root] = False
            queue = [root]
            while queue:
                query = queue.pop()
                if 2 * np.count_nonzero(free[left]) < len(left):
                    left = left[free[left]]
                    flat = np.concatenate([ids[i] for i in left]) if len(left) else flat[:0]
                    starts = np.cumsum(sizes[left]) - sizes[left]
                size = sizes[query]
                a = np.searchsorted(sizes[left], -(-size * similarity // 100))
                b = np.searchsorted(sizes[left], size * 100 // similarity, "right")
                if a >= b:
                    continue
                marked[ids[query]] = True
                begin, end = starts[a], starts[b] if b < len(left) else len(flat)
                shared = np.add.reduceat(marked[flat[begin:end]], starts[a:b] - begin, dtype=np.int64)
                marked[ids[query]] = False
                near = left[a:b][100 * shared >= similarity * (size + sizes[left[a:b]] - shared)]
                near = near[free[near]]
                free[near] = False
                queue.extend(near.tolist())
                pairs.extend((root, i) for i in near.tolist())
        pairs = np.array(pairs, np.int64).reshape(-1, 2)
        return pa.table({"a": nodes[pairs[:, 0]], "b": nodes[pairs[:, 1]]})
    return run


def _shared_tokens(nodes: DataFrame) -> DataFrame:
    """Nodes that share a low token with another: ``node, n, k, grp, tokens``."""
    tokens = nodes.select("node", "n", "k", F.explode("low").alias("token"))
    shared = tokens.groupBy("token").agg(F.count("*").alias("df")).where("df > 1").select("token")
    return materialize(tokens.join(shared, "token").groupBy("node").agg(
        F.first("n").alias("n"), F.first("k").alias("k"), F.min("token").alias("grp"),
        F.collect_list("token").alias("tokens")))


def _dealt(members: DataFrame, block_tokens: int) -> DataFrame:
    """Deal each group's members to as many blocks as its size asks for."""
    blocks_of = members.groupBy("grp").agg(F.ceil(F.sum(F.col("n") + 500) / block_tokens).cast("int").alias("blocks"))
    return members.join(blocks_of, "grp").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))


def _visits(nodes: DataFrame) -> DataFrame:
    """Which nodes must be compared with the members of which other group.

    ``nodes`` has ``node, k, tokens, grp, members, apart``, the last for groups whose
    members have not all been compared; they may visit their own group.  Returns
    ``node, grp``.
    """
    cells = nodes.select("grp", "members", "apart", F.explode("tokens").alias("token")).groupBy("grp", "token").agg(
        F.count("*").alias("holders"), F.first("members").alias("members"), F.first("apart").alias("apart"))
    cells = materialize(cells)
    common = materialize(cells.groupBy("token").agg(F.count("*").alias("groups"))
                         .where(F.col("groups") > COMMON_GROUPS).select("token", F.lit(True).alias("common")))
    tokens = (nodes.select("node", "k", "grp", "members", F.explode("tokens").alias("token"))
              .join(common, "token", "left"))
    marked = materialize(
        tokens.groupBy("node").agg(
            F.first("k").alias("k"), F.first("grp").alias("own"), F.first("members").alias("own_members"),
            F.count("common").alias("n_common"), F.collect_list(F.struct("token", "common")).alias("tokens"))
        .withColumn("usual", F.expr("2 * n_common >= k")))
    # Common tokens are looked up only by nodes made mostly of them, and only in their groups.
    looked_up = (marked.select("node", "k", "own", "own_members", "n_common", "usual", F.explode("tokens").alias("t"))
                 .select("*", "t.token", "t.common").drop("t").where("common is null or usual"))
    asking = marked.where("usual").select(F.col("own").alias("grp"), F.lit(True).alias("asks")).distinct()
    matrix = (cells.join(looked_up.select(F.col("own").alias("grp"), "token").distinct(), ["grp", "token"])
              .join(asking, "grp", "left"))
    needed = F.when(F.col("usual"), F.expr("k / 2")).otherwise(F.greatest(F.lit(1), F.expr("k / 2 - n_common")))
    found = (looked_up.withColumn("needed", needed).join(matrix, "token")
             .where("grp <> own or (apart and holders > 1)")
             # Smaller groups are looked at only where their members may miss this one from below.
             .where("(members, grp) >= (own_members, own) or (asks and not usual)")
             .groupBy("node", "grp").agg(
                 F.count("*").alias("hits"), F.first("needed").alias("needed"), F.first("own").alias("own"),
                 F.first("own_members").alias("own_members"), F.first("members").alias("members"))
             .where("hits >= needed"))
    found = materialize(found.withColumn("upward", F.expr("(members, grp) >= (own_members, own)")))
    # The smaller group's members visit the larger one.  Those made of common tokens may
    # pass the bound only as seen from the larger group, so they visit whenever it does.
    seen_from_above = found.where("not upward").select(F.col("grp").alias("own"), F.col("own").alias("grp")).distinct()
    return materialize(found.where("upward").select("node", "grp").union(
        marked.where("usual").select("node", "own").join(seen_from_above, "own").select("node", "grp")).distinct())


def _open(docs: DataFrame, places: DataFrame, size: int, similarity: int) -> DataFrame:
    """Links between similar sets that meet in a block; ``places`` is ``node, grp, block``."""
    visits = places.groupBy("node").agg(F.collect_set(F.struct("grp", "block")).alias("visits"))
    sets = docs.join(visits, docs.doc_id == visits.node).select("doc_id", "text", "visits").mapInArrow(
        _sets(size), "grp long, block int, node long, tokens binary")
    return sets.groupBy("grp", "block").applyInArrow(_link_block(similarity), "a long, b long")


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      size: int = SHINGLE_WORDS, similarity: int = SIMILARITY,
                      block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``similarity`` % or more.

    Returns ``doc_id, n_shingles, component_id``, one row per input row; the component is
    the smallest id reachable over links.  Words compare without the case of A to Z.  A
    text without words has an empty set and links with nothing, not even its copies.
    Rows that repeat an id count as one document, so their links join.  A row without an
    id has no component.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    sketched = materialize(docs.mapInArrow(
        _sketch(size), "doc_id long, n_shingles long, set_a long, set_b long, low array<long>"))
    nodes = materialize(
        sketched.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b").agg(
            F.min("doc_id").alias("node"), F.count("*").alias("copies"), F.first("n_shingles").alias("n"),
            F.first("low").alias("low")).withColumn("k", F.size("low")))
    shared = _shared_tokens(nodes)
    everywhere = F.explode(F.expr("sequence(0, blocks - 1)")).alias("block")

    own = materialize(_dealt(shared.select("node", "n", "grp", (F.size("tokens") / F.col("k")).alias("typical")), block_tokens))
    hubs = own.where("blocks > 1").groupBy("grp", F.pmod(F.xxhash64("node", F.lit(1)), F.lit(HUBS)).alias("part")).agg(
        F.max_by("node", F.struct("typical", "node")).alias("node"), F.first("blocks").alias("blocks"))
    places = own.select("node", "grp", "block").union(hubs.select("node", "grp", everywhere))
    links = materialize(_open(docs, places, size, similarity))
    classes = components(links)

    grouped = (shared.join(own.select("node", "blocks"), "node").join(classes, "node", "left")
               .select("node", "n", "k", "tokens", F.when(F.col("component").isNull(), F.col("grp")).otherwise(F.xxhash64("component")).alias("grp"),
                       (F.col("component").isNull() & (F.col("blocks") > 1)).alias("apart")))
    grouped = materialize(grouped.join(grouped.groupBy("grp").agg(F.count("*").alias("members")), "grp"))
    visits = _visits(grouped)
    opened = materialize(_dealt(
        grouped.join(visits.select("grp").distinct(), "grp").select("node", "n", "grp"), block_tokens))
    visitors = visits.join(opened.select("grp", "blocks").distinct(), "grp").select("node", "grp", everywhere)
    rest = _open(docs, opened.select("node", "grp", "block").union(visitors), size, similarity)
    classes = components(links.union(rest))

    salts = 16
    joined = (nodes.join(classes, "node", "left").where("copies > 1 or component is not null")
              .select("set_a", "set_b", F.coalesce("component", "node").alias("component"),
                      F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt")))
    return (sketched.withColumn("salt", F.pmod("doc_id", F.lit(salts)).cast("int"))
            .join(joined, ["set_a", "set_b", "salt"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id"))
                    .otherwise(F.col("doc_id")).alias("component_id")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document of ``folder``."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))
