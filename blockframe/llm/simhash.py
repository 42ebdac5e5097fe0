"""SimHash near-dedup: link fingerprints that differ in a few bits.

Equal fingerprints are first merged. If two 64-bit fingerprints differ in at
most ``k`` bits, then at least one of ``k + 1`` blocks of bits is equal in
both. So each fingerprint is sent once per block, to the task that owns the
block's value, and there joins a binary trie whose top levels are that value.
The trie is joined with itself: pairs of nodes are walked down together, each
step adds the bits in which their paths differ, and a pair is dropped once it
has more than ``k``. Links leave a task as a forest, not as all pairs, and the
groups are the connected components of those forests.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockframe.operators.graph import connected_components
from blockframe.session import bound_arrow_batches, ship_package

BITS = 64
SEED = 42
FRONTIER = 1 << 20  # node pairs expanded at once; more are taken in turns


def fingerprint(data: bytes | None, words_per_shingle: int) -> int:
    """SimHash of a UTF-8 text over word shingles; 0 for a text without words.

    A-Z are lower-cased, words are runs without white space, repeated shingles
    count each time, and a text of fewer words is one shingle.
    """
    words = (data or b"").lower().split()
    if not words:
        return 0
    text = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    k = min(words_per_shingle, len(words))
    starts = np.concatenate(([0], ends[:-1] + 1))[:len(words) - k + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(text[a:b], SEED) for a, b in zip(starts, ends[k - 1:].tolist())),
                         np.uint64, len(starts))
    ones = np.zeros(BITS, dtype=np.int64)
    for part in range(0, len(hashes), 1 << 16):
        block = hashes[part:part + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def fingerprints(text: Column, words_per_shingle: int) -> Column:
    """The fingerprint as a signed 64-bit column."""
    @F.pandas_udf("long")
    def udf(texts: pd.Series) -> pd.Series:
        values = [fingerprint(x, words_per_shingle) for x in texts]
        return pd.Series(np.array(values, dtype=np.uint64).view(np.int64))
    return udf(text.cast("binary"))


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the groups joined by links a-b their smallest member as label, in place."""
    while True:
        la, lb = label[a], label[b]
        differ = la != lb
        if not differ.any():
            return
        a, b, la, lb = a[differ], b[differ], la[differ], lb[differ]
        np.minimum.at(label, np.maximum(la, lb), np.minimum(la, lb))
        while True:
            up = label[label]
            if (up == label).all():
                break
            label[:] = up


def _levels(keys: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The trie over sorted distinct keys: per depth, the first key and the last key + 1 of each node."""
    change = np.bitwise_xor(keys[1:], keys[:-1])
    levels = []
    for depth in range(BITS + 1):
        first = np.concatenate(([True], (change >> np.uint64(BITS - depth)) != 0 if depth else np.zeros(len(change), bool)))
        lo = np.flatnonzero(first)
        levels.append((lo, np.append(lo[1:], len(keys))))
    return levels


def self_join(keys: np.ndarray, label: np.ndarray, equal_bits: int, distance: int) -> None:
    """Link sorted distinct keys that share their first bits and differ in at most ``distance`` others.

    ``label`` (group of each key by index) is updated in place. Node pairs whose
    keys already are one group are dropped too: they could add no new link.
    """
    if len(keys) < 2:
        return
    levels = _levels(keys)
    nodes = np.arange(len(levels[equal_bits][0]))
    lo, hi = levels[equal_bits]
    nodes = nodes[hi - lo > 1]
    stack = [(equal_bits, nodes, nodes, np.zeros(len(nodes), dtype=np.int8))]
    while stack:
        depth, a, b, err = stack.pop()
        if len(a) > FRONTIER:
            half = len(a) // 2
            stack.append((depth, a[half:], b[half:], err[half:]))
            stack.append((depth, a[:half], b[:half], err[:half]))
            continue
        lo, hi = levels[depth]
        least, most = np.minimum.reduceat(label, lo), np.maximum.reduceat(label, lo)
        open_ = ~((least[a] == most[a]) & (least[b] == most[b]) & (least[a] == least[b]))
        single = (hi[a] - lo[a] == 1) & (hi[b] - lo[b] == 1)
        ends = open_ & single
        x, y = lo[a[ends]], lo[b[ends]]
        near = np.bitwise_count(keys[x] ^ keys[y]) <= distance
        _merge(label, x[near], y[near])
        rest = open_ & ~single
        a, b, err = a[rest], b[rest], err[rest]
        if not len(a) or depth == BITS:
            continue
        below = levels[depth + 1][0]
        bit = (keys[below] >> np.uint64(BITS - 1 - depth)) & np.uint64(1)
        child = np.full((2, len(lo)), -1)
        child[bit.astype(np.int64), np.searchsorted(lo, below, side="right") - 1] = np.arange(len(below))
        found = []
        for i, j in ((0, 0), (1, 1), (0, 1), (1, 0)):
            keep = (child[i][a] >= 0) & (child[j][b] >= 0) & (err + (i != j) <= distance)
            if (i, j) == (1, 0):
                keep &= a != b  # the mirror image of (0, 1)
            found.append((child[i][a[keep]], child[j][b[keep]], err[keep] + np.int8(i != j)))
        stack.append((depth + 1, *(np.concatenate(parts) for parts in zip(*found))))


def _blocks(distance: int) -> list[tuple[int, int]]:
    """Start and width of ``distance + 1`` blocks that cover all bits."""
    cuts = [BITS * i // (distance + 1) for i in range(distance + 2)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def links(prints: DataFrame, distance: int) -> DataFrame:
    """A forest ``(a, b)`` of ``rep`` values whose fingerprints ``f`` are within ``distance`` bits.

    ``prints(f, rep)`` holds each fingerprint once.
    """
    blocks = _blocks(distance)
    turned = F.explode(F.array(*[
        F.struct(F.lit(i).alias("block"),
                 (F.shiftleft("f", start).bitwiseOR(F.shiftrightunsigned("f", BITS - start)) if start else F.col("f")).alias("key"))
        for i, (start, _) in enumerate(blocks)]))
    width = min(w for _, w in blocks)
    spread = prints.select("rep", turned.alias("x")).select("rep", "x.block", "x.key")
    spread = spread.repartition("block", F.shiftrightunsigned("key", BITS - width))

    def join(batches):
        held = list(batches)
        if not held:
            return
        table = pa.Table.from_batches(held)
        block = table["block"].to_numpy()
        keys = table["key"].to_numpy().view(np.uint64)
        rep = table["rep"].to_numpy()
        for i in np.unique(block):
            mine = np.flatnonzero(block == i)
            mine = mine[np.argsort(keys[mine], kind="stable")]
            label = np.arange(len(mine))
            self_join(keys[mine], label, blocks[i][1], distance)
            moved = np.flatnonzero(label != np.arange(len(mine)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(rep[mine[moved]], pa.int64()), pa.array(rep[mine[label[moved]]], pa.int64())], ["a", "b"])

    return spread.mapInArrow(join, "a long, b long")


def near_duplicates(docs: DataFrame, words_per_shingle: int = 4, distance: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs(doc_id, text)``.

    Documents are linked if their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the smallest doc_id that links lead to. Null and
    empty texts have fingerprint 0 and are linked like any other. Rows with a
    null doc_id get a result too, but never name a component unless all its
    ids are null; their component_id then is null.
    """
    spark = docs.sparkSession
    ship_package(spark)
    bound_arrow_batches(spark)
    marked = docs.select("doc_id", fingerprints(F.col("text"), words_per_shingle).alias("f"))
    marked = _written(marked)
    prints = marked.groupBy("f").agg(F.min("doc_id").alias("rep")).checkpoint()
    named = prints.where(F.col("rep").isNotNull())
    groups = connected_components(links(named, distance))
    place = prints.join(groups, F.col("rep") == F.col("node"), "left").select(
        "f", F.coalesce("component", "rep").alias("component_id")).checkpoint()
    return marked.join(place, "f").select(
        "doc_id", F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint"), "component_id")


def _written(df: DataFrame) -> DataFrame:
    from blockframe.sinks.storage import run_folder
    path = run_folder(df.sparkSession, "fingerprints")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
