"""Near-duplicates by SimHash fingerprints that differ in a few bits.

Equal fingerprints are folded into one first.  Of ``max_bits`` + a parts of their
64 bits, two fingerprints within ``max_bits`` agree in at least a.  Each is
therefore sent to one task for every choice of a parts, keyed by their bits.  More
fingerprints get a larger a, hence longer keys, so that few share one by chance.
The fingerprints of a key stand in Gray-code order, in which neighbours share most
bits, under a tree whose nodes hold the bit pattern that all fingerprints below
them share.  Two nodes whose patterns already differ in more than ``max_bits``
bits rule out every pair below them.

Only connected groups are wanted, so a key with k fingerprints answers with at
most k - 1 links, and node pairs that are linked already are not looked at
again.  A key with very many fingerprints is split into parts that meet in pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from kopek.llm.words import without_rows
from kopek.operators.common import bounded_broadcast
from kopek.operators.graph import connected_components
from kopek.session import checkpoint_dir

#: Children of a node of the Gray-order tree.
FAN = 16
#: Fingerprints of one key that a task compares at most.
GROUP = 50_000
#: Unrelated fingerprints that may share a key on average before keys get longer.
STRANGERS = 1000
#: Partitions over which one group's fingerprints are spread.
SPREAD = 8
_BLOCK = 1 << 15


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """64 bits, each set if it is set in over half of the hashes of the word shingles.

    Words stand between ASCII white space, A-Z count as a-z.  A text of fewer
    words than a shingle is one shingle; one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    length = min(shingle, len(words))
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts, ends = ends - sizes, ends[length - 1:]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(ends), _BLOCK):
        last = ends[at:at + _BLOCK]
        hashes = np.fromiter((xxh64_intdigest(joined[a:b], 42) for a, b in
                              zip(starts[at:at + len(last)].tolist(), last.tolist(), strict=True)),
                             "<u8", len(last))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int32)
    chosen = np.packbits(2 * counts > len(ends), bitorder="little")
    return int(chosen.view("<u8")[0])


def fingerprints(documents: DataFrame, shingle: int = 4, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` (64 bits as a long) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle) for t in batch.column(2).to_pylist()],
                             np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found.view(np.int64))],
                names=["doc_id", "text_hash", "fingerprint"])

    rows = documents.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"),
                            F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, text_hash long, fingerprint long")


class _Groups:
    """Connected groups of positions 0..n-1, merged link by link."""

    def __init__(self, n: int) -> None:
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        pairs = np.sort(np.stack([self.root[a], self.root[b]], axis=1), axis=1)
        pairs = np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0)
        if not len(pairs):
            return
        parent: dict[int, int] = {}

        def top(x: int) -> int:
            while x in parent:
                x = parent[x]
            return x

        for x, y in pairs.tolist():
            x, y = top(x), top(y)
            if x != y:
                parent[max(x, y)] = min(x, y)
        moved = np.arange(len(self.root))
        for x in parent:
            moved[x] = top(x)
        self.root = moved[self.root]


def near_links(values: np.ndarray, max_bits: int) -> np.ndarray:
    """Links (i, j) that join all ``values`` (in Gray order) connected within ``max_bits``."""
    values = values.astype(np.uint64)
    groups = _Groups(len(values))
    near = np.flatnonzero(np.bitwise_count(values[1:] ^ values[:-1]) <= max_bits)
    groups.link(near, near + 1)
    # Level 0: the fingerprints.  Above: the bits in which all children agree.
    levels = [(values, np.full(len(values), ~np.uint64(0)))]
    while len(levels[-1][0]) > 1:
        pattern, mask = (np.pad(x, (0, -len(x) % FAN), "edge").reshape(-1, FAN)
                         for x in levels[-1])
        differ = np.bitwise_or.reduce(pattern ^ pattern[:, :1], axis=1)
        mask = np.bitwise_and.reduce(mask, axis=1) & ~differ
        levels.append((pattern[:, 0] & mask, mask))
    waiting = [(len(levels) - 1, np.zeros((1, 2), np.int64))]
    children = np.stack(np.meshgrid(np.arange(FAN), np.arange(FAN)), axis=-1).reshape(-1, 2)
    while waiting:
        level, pairs = waiting.pop()
        if level == 0:
            groups.link(pairs[:, 0], pairs[:, 1])
            continue
        if len(pairs) > 2048:
            waiting += [(level, pairs[2048:])]
            pairs = pairs[:2048]
        # Pairs below which everything is one group already have no more to tell.
        nodes = np.arange(0, len(values), FAN ** level)
        lowest = np.minimum.reduceat(groups.root, nodes)[pairs].min(axis=1)
        pairs = pairs[lowest != np.maximum.reduceat(groups.root, nodes)[pairs].max(axis=1)]
        pattern, mask = levels[level - 1]
        below = (pairs[:, None, :] * FAN + children).reshape(-1, 2)
        below = below[(below[:, 0] <= below[:, 1]) & (below[:, 1] < len(pattern))]
        a, b = below[:, 0], below[:, 1]
        apart = np.bitwise_count((pattern[a] ^ pattern[b]) & mask[a] & mask[b])
        if len(below := below[apart <= max_bits]):
            waiting.append((level - 1, below))
    joined = np.flatnonzero(groups.root != np.arange(len(values)))
    return np.stack([groups.root[joined], joined], axis=1)


def _link_keys(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links of each run of rows with equal (key, part); rows come in that order."""
    def answer(prints: np.ndarray) -> pa.RecordBatch:
        links = near_links(prints.view(np.uint64), max_bits)
        return pa.RecordBatch.from_arrays([pa.array(prints[links[:, 0]]),
                                           pa.array(prints[links[:, 1]])], names=["a", "b"])

    kept: list[np.ndarray] = []
    now = None
    for batch in batches:
        key, part, prints = (batch.column(i).to_numpy() for i in range(3))
        cuts = np.flatnonzero((key[1:] != key[:-1]) | (part[1:] != part[:-1])) + 1
        for a, b in zip([0, *cuts], [*cuts, len(key)], strict=True):
            if a == b:
                continue
            if now != (key[a], part[a]):
                if sum(map(len, kept)) > 1:
                    yield answer(np.concatenate(kept))
                kept, now = [], (key[a], part[a])
            kept.append(prints[a:b])
    if sum(map(len, kept)) > 1:
        yield answer(np.concatenate(kept))


def parts_to_agree(fingerprints: int, max_bits: int) -> int:
    """How many parts a key takes so that few of so many fingerprints share one by chance."""
    for agree in (1, 2, 3):
        if fingerprints >> (64 * agree // (max_bits + agree)) < STRANGERS:
            return agree
    return 4


def _keys(max_bits: int, agree: int) -> list[Column]:
    """One key for every choice of ``agree`` parts: their bits and the choice's number."""
    parts = max_bits + agree
    spans = list(pairwise(64 * i // parts for i in range(parts + 1)))
    keys = []
    for number, chosen in enumerate(choices := list(combinations(spans, agree))):
        key = F.lit(0).cast("long")
        for low, high in chosen:
            bits = F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << (high - low)) - 1))
            key = F.shiftleft(key, high - low).bitwiseOR(bits)
        keys.append(key * len(choices) + number)
    return keys


def linked_fingerprints(distinct: DataFrame, max_bits: int = 4, group: int = GROUP,
                        agree: int | None = None) -> DataFrame:
    """Pairs (a, b) that connect all fingerprints linked within ``max_bits`` bits.

    ``distinct`` has each ``fingerprint`` once; ``max_bits`` is at least 1.
    ``agree`` is the number of parts in a key, by default as many as the
    fingerprints need; the links connect the same groups whatever it is.
    """
    keys = _keys(max_bits, agree or parts_to_agree(distinct.count(), max_bits))
    gray = F.col("fingerprint")
    for shift in (1, 2, 4, 8, 16, 32):  # rank in Gray-code order
        gray = gray.bitwiseXOR(F.shiftrightunsigned(gray, shift))
    rows = distinct.withColumn("gray", gray).withColumn("key", F.explode(F.array(*keys)))
    # Large keys: n parts, and a task for every two of them.
    large = (rows.groupBy("key").count().where(F.col("count") > group)
             .select("key", F.ceil(2 * F.col("count") / group).cast("int").alias("n"))
             .checkpoint())
    own = F.pmod(F.xxhash64("fingerprint"), F.col("n")).cast("int")
    parts = F.when(F.col("n").isNull(), F.array(F.lit(0))).otherwise(F.transform(
        F.sequence(F.lit(0), F.col("n") - 1),
        lambda other: F.least(own, other) * F.col("n") + F.greatest(own, other)))
    return (rows.join(bounded_broadcast(large), "key", "left")
            .select("key", F.explode(parts).alias("part"), "fingerprint", "gray")
            .repartition("key", "part").sortWithinPartitions("key", "part", "gray")
            .select("key", "part", "fingerprint")
            .mapInArrow(lambda batches: _link_keys(batches, max_bits), "a long, b long"))


def _grouped(documents: DataFrame, shingle: int, max_bits: int, id_col: str,
             text_col: str) -> DataFrame:
    """Every row with its ``fingerprint`` and the ``first`` row (by id, then text) of its group."""
    checkpoint_dir(documents.sparkSession)
    rows = fingerprints(documents, shingle, id_col, text_col).checkpoint()
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    distinct = rows.groupBy("fingerprint").agg(F.min(row).alias("first")).checkpoint()
    found = connected_components(linked_fingerprints(distinct.select("fingerprint"), max_bits))
    linked = distinct.join(found.withColumnRenamed("vertex", "fingerprint"), "fingerprint")
    alone = distinct.join(found, F.col("fingerprint") == F.col("vertex"), "left_anti")
    # Fingerprints of one large group are spread over partitions; its first row is repeated.
    first = (linked.groupBy("component").agg(F.min("first").alias("first"))
             .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))))
    salt = F.pmod(F.xxhash64("fingerprint"), F.lit(SPREAD)).cast("int")
    of = (linked.drop("first").withColumn("salt", salt).join(first, ["component", "salt"])
          .select("fingerprint", "first").unionByName(alone.select("fingerprint", "first")))
    return rows.join(of, "fingerprint")


def near_duplicates(documents: DataFrame, shingle: int = 4, max_bits: int = 4,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    ``component_id`` is the smallest id among all documents reachable over
    links of at most ``max_bits`` differing bits.  NULL and empty texts share
    fingerprint 0 and are linked like any others.  Repeated rows stay repeated.
    """
    return (_grouped(documents, shingle, max_bits, id_col, text_col)
            .select("doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")))


def keep_one(documents: DataFrame, shingle: int = 4, max_bits: int = 4, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id.

    Columns are unchanged.  Of rows that share both id and text, one stays.
    """
    groups = _grouped(documents, shingle, max_bits, id_col, text_col).checkpoint()
    is_first = (F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
                & (F.col("text_hash") == F.col("first.text_hash")))
    others = groups.where(~is_first).select("doc_id", "text_hash").distinct().checkpoint()
    left = without_rows(documents, others, id_col, text_col)
    repeated = (groups.where(is_first).groupBy("doc_id", "text_hash").count()
                .where(F.col("count") > 1).select("doc_id", "text_hash").checkpoint())
    if repeated.isEmpty():
        return left
    again = without_rows(left, repeated, id_col, text_col, how="left_semi")
    return (without_rows(left, repeated, id_col, text_col)
            .unionByName(again.dropDuplicates([id_col, text_col])))
