"""MinHash near-dedup: a chosen-path join of documents with similar shingle sets.

Each document is a set of word shingles; equal sets are merged first. For every
other document, minwise tokens are drawn: the smallest shingle under each of
many random orders, which two documents share as often as their sets overlap.
Several independent trees then sort the documents. A tree's node picks an order
and sends each document on by its token; now and then a second order is picked,
so that similar pairs do not die out on long paths. Nodes with few documents
are compared exhaustively, larger ones branch again.

Comparisons within a node use short sketches with a wide margin. What they let
through is compared once more on full sets, and only confirmed links join
documents into groups.

Trees find a link with a high chance, not for certain. So the groups are
compared at the end: put the shingles of all documents in one order, and two
similar sets have some of their first shingles in common. Documents of
different groups that have enough of them in common are confirmed as well,
unless short parity codes already show that their sets differ too much.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from blockframe.llm.batches import groups, portions
from blockframe.llm.simhash import _merge as merge_labels
from blockframe.operators.graph import connected_components
from blockframe.session import bound_arrow_batches, ship_package
from blockframe.sinks.storage import run_folder

ORDERS = 128           # random orders; a sketch keeps two bits of each one's token
BRANCHING = 64         # orders that tree nodes pick from
SKETCH_WORDS = ORDERS // 32
COMMON = 500_000       # shingles known to be common; the others count as rare, which costs time but no link
PAIRS = np.uint64(0x5555555555555555)

_random = np.random.default_rng(13)
WORD_FACTORS = _random.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
ORDER_FACTORS = _random.integers(0, 2**63, ORDERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_set(data: bytes | None, words_per_shingle: int, known: dict[bytes, int]) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles; ``known`` remembers word hashes."""
    words = (data or b"").lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    new = {w: xxhash.xxh3_64_intdigest(w) for w in set(words).difference(known)}
    known.update(new)
    hashes = np.fromiter(map(known.__getitem__, words), dtype=np.uint64, count=len(words))
    k = min(words_per_shingle, len(words))
    total = np.full(len(words) - k + 1, k, dtype=np.uint64)
    for i in range(k):
        total = _mix(total * WORD_FACTORS[i] + hashes[i:len(hashes) - k + 1 + i])
    return np.unique(total)


def parity(shingles: np.ndarray) -> bytes:
    """Whether an odd number of shingles falls into each of some slots: two to four slots a shingle, a bit each."""
    slots = 1 << max(6, int(2 * len(shingles) - 1).bit_length())
    held = np.bincount((shingles & np.uint64(slots - 1)).astype(np.int64), minlength=slots)
    return np.packbits((held & 1).astype(np.uint8)).tobytes()


def least_difference(one: bytes, two: bytes) -> int:
    """How many shingles at least are in only one of two sets, by their parity codes: common ones cancel out."""
    a, b = sorted((np.frombuffer(one, dtype=np.uint8), np.frombuffer(two, dtype=np.uint8)), key=len)
    while len(b) > len(a):
        b = b[:len(b) // 2] ^ b[len(b) // 2:]
    return int(np.bitwise_count(a ^ b).sum())


@F.arrow_udf(IntegerType())
def _least_differences(one: pa.Array, two: pa.Array) -> pa.Array:
    return pa.array(map(least_difference, one.to_pylist(), two.to_pylist()), pa.int32())


def _described(batches: Iterator[pa.RecordBatch], words_per_shingle: int) -> Iterator[pa.RecordBatch]:
    known: dict[bytes, int] = {}
    for batch in portions(batches):
        if len(known) > 200_000:
            known.clear()
        sets = [shingle_set(t, words_per_shingle, known) for t in batch.column("text").to_pylist()]
        sizes = np.fromiter(map(len, sets), dtype=np.int64, count=len(sets))
        filled = np.flatnonzero(sizes)
        tokens = np.zeros((ORDERS, len(sets)), dtype=np.uint64)
        everything = np.concatenate([*sets, np.empty(0, dtype=np.uint64)])
        starts = (np.cumsum(sizes) - sizes)[filled]
        if len(filled):
            for i, factor in enumerate(ORDER_FACTORS):
                tokens[i, filled] = np.minimum.reduceat(everything * factor, starts)
        tokens = _mix(tokens)
        sketch = np.zeros((len(sets), SKETCH_WORDS), dtype=np.uint64)
        for i in range(ORDERS):
            sketch[:, i // 32] |= (tokens[i] & np.uint64(3)) << np.uint64(2 * (i % 32))
        keys = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
        values, counts = np.unique(everything, return_counts=True)
        common = values[counts > max(8, len(sets) / 200)].view(np.int64)
        lists = lambda flat, n: pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * n, pa.int32()), flat)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(sizes), pa.array(keys, pa.binary()),
            lists(pa.array(sketch.reshape(-1).view(np.int64)), SKETCH_WORDS),
            lists(pa.array((tokens[:BRANCHING].T >> np.uint64(32)).astype(np.uint32).reshape(-1).view(np.int32)), BRANCHING),
            # the first row of a portion names what is common in all of it
            pa.ListArray.from_arrays(pa.array([0] + [len(common)] * len(sets), pa.int32()), pa.array(common)),
            pa.array(map(parity, sets), pa.binary()), batch.column("text")],
            ["doc_id", "n_shingles", "key", "sketch", "tokens", "common", "parity", "text"])


def _shingled(batches: Iterator[pa.RecordBatch], words_per_shingle: int) -> Iterator[pa.RecordBatch]:
    known: dict[bytes, int] = {}
    for batch in portions(batches):
        if len(known) > 200_000:
            known.clear()
        sets = [shingle_set(t, words_per_shingle, known).tobytes() for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(sets, pa.binary())], ["row", "shingles"])


def described(docs: DataFrame, words_per_shingle: int) -> DataFrame:
    """Each row with the digest, sketch and minwise tokens of its shingle set, written once; ``row`` numbers the rows.

    Texts are kept instead of their sets, which take more room and are needed again for few rows only.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    made = docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        lambda batches: _described(batches, words_per_shingle),
        f"doc_id {id_type}, n_shingles bigint, key binary, sketch array<bigint>, tokens array<int>, common array<bigint>, "
        "parity binary, text binary")
    return _written(made.withColumn("row", F.monotonically_increasing_id()))


def _written(df: DataFrame) -> DataFrame:
    """``df`` stored in the shared folder. Later joins then go by its real size, which estimates over many rounds lose."""
    path = run_folder(df.sparkSession, "near-duplicates")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# ---------------------------------------------------------------- trees
def _branch(node: Column, similarity: float, tokens: Column) -> Column:
    """The nodes below ``node`` that a document goes to: one, and a second often enough to keep similar pairs alive."""
    def child(turn: int) -> Column:
        order = F.pmod(F.xxhash64(node, F.lit(turn)), F.lit(BRANCHING)).cast("int")
        return F.xxhash64(node, order, F.get(tokens, order))
    second = F.pmod(F.xxhash64(node, F.lit(2)), F.lit(1000)) < int(1000 * (1 / similarity - 1))
    return F.when(second, F.array(child(0), child(1))).otherwise(F.array(child(0)))


def small_nodes(rows: DataFrame, similarity: float, trees: int, most_rows: int, most_shingles: int,
                levels: int) -> DataFrame:
    """``(node, row, n_shingles, sketch)``: the nodes in which ``rows`` are to be compared, all within both limits.

    A node still too large after ``levels`` branchings holds documents that
    nearly all are alike. It is cut into slices, each with the same few of its
    documents added, through which the slices are linked. Links between slices
    that nothing else joins are left to ``between_groups``.
    """
    narrow = ["row", "n_shingles", "sketch"]
    roots = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(trees - 1).cast("bigint")))
    state = rows.select(*narrow, "tokens", roots.alias("node"))
    done = None
    for level in range(levels + 1):
        state = state.select(*narrow, F.explode(_branch(F.col("node"), similarity, F.col("tokens"))).alias("node"))
        large = _written(state.groupBy("node").agg(F.count("*").alias("rows"), F.sum("n_shingles").alias("shingles")).where(
            (F.col("rows") > most_rows) | ((F.col("shingles") > most_shingles) & (F.col("rows") > 1))))
        if large.isEmpty():
            closed = state.select("node", *narrow)
            return closed if done is None else done.unionByName(closed)
        closed = state.join(large, "node", "left_anti").select("node", *narrow)
        done = closed if done is None else done.unionByName(closed)
        # only documents of large nodes carry their tokens on
        state = state.join(large, "node").select("node", *narrow, "rows", "shingles")
        if level < levels:
            state = _written(state.join(rows.select("row", "tokens"), "row").drop("rows", "shingles"))
    slices = F.ceil(F.greatest(2 * F.col("rows") / most_rows, 2 * F.col("shingles") / most_shingles))
    shared = F.pmod(F.xxhash64("row", "node"), F.ceil(F.col("rows") / 16)) == 0
    own = F.array(F.pmod(F.xxhash64("node", "row", F.lit(1)), slices))
    spread = state.withColumn("slice", F.explode(F.when(shared, F.sequence(F.lit(0).cast("bigint"), slices - 1)).otherwise(own)))
    return done.unionByName(spread.select(F.xxhash64("node", "slice").alias("node"), *narrow))


# ---------------------------------------------------------------- comparisons
def _likely(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Per node, the documents that sketches put near each other, directly or through others, as ``(group, row)``."""
    # six standard deviations beyond the differences expected at the required similarity
    odds = (1 - similarity) * 3 / 4
    most = ORDERS * odds + 6 * (ORDERS * odds * (1 - odds)) ** 0.5
    for table in groups(batches, "node"):
        node, row = table["node"].to_numpy(), table["row"].to_numpy()
        size = table["n_shingles"].to_numpy()
        sketch = table["sketch"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, SKETCH_WORDS)
        label = np.arange(len(row))
        one, step = np.arange(len(row)), 1
        while True:  # every row against the one `step` further on, as long as nodes reach that far
            one = one[one + step < len(row)]
            one = one[node[one] == node[one + step]]
            if not len(one):
                break
            two = one + step
            fits = (np.minimum(size[one], size[two]) >= similarity * np.maximum(size[one], size[two]) - 1e-6) & (row[one] != row[two])
            a, b = one[fits], two[fits]
            x = sketch[a] ^ sketch[b]
            near = np.bitwise_count((x | (x >> np.uint64(1))) & PAIRS).sum(axis=1) <= most
            merge_labels(label, a[near], b[near])
            step += 1
        groups_of = np.bincount(label, minlength=len(label))
        inside = np.flatnonzero(groups_of[label] > 1)
        if not len(inside):
            continue
        inside = inside[np.lexsort((row[inside], label[inside]))]
        first = np.flatnonzero(np.concatenate(([True], label[inside][1:] != label[inside][:-1])))
        # trees that find the same documents together give the same group number
        mixed = _mix(row[inside].astype(np.uint64) * ORDER_FACTORS[0] + ORDER_FACTORS[1])
        number = _mix(np.add.reduceat(mixed, first)).view(np.int64)
        number = np.repeat(number, np.diff(np.append(first, len(inside))))
        yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(row[inside])], ["group", "row"])


def confirm(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join sets with ``100 * common >= percent * all``, directly or through others.

    Groups are completed one after the other: each set of a group is compared
    at once with all sets that no group has yet, and takes in those near it.
    """
    sizes = np.fromiter(map(len, sets), dtype=np.int64, count=len(sets))
    starts = np.cumsum(sizes) - sizes
    values, members = np.unique(np.concatenate(sets), return_inverse=True)
    held = np.zeros(len(values), dtype=np.int32)
    free, of_free = np.arange(len(sets)), members
    links = []
    while len(free) > 1:
        group = [int(free[0])]
        free, of_free = free[1:], of_free[sizes[free[0]]:]
        for i in group:  # grows on the way
            if not len(free):
                break
            mine = members[starts[i]:starts[i] + sizes[i]]
            held[mine] = 1
            common = np.add.reduceat(held[of_free], np.cumsum(sizes[free]) - sizes[free])
            held[mine] = 0
            near = 100 * common >= percent * (sizes[i] + sizes[free] - common)
            if near.any():
                found = free[near].tolist()
                links += [(i, j) for j in found]
                group += found
                of_free = of_free[np.repeat(~near, sizes[free])]
                free = free[~near]
    return links


def _confirmed(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for table in groups(batches, "group"):
        group, row = table["group"].to_numpy(), table["row"].to_numpy()
        edges = [*np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1]))).tolist(), len(group)]
        a, b = [], []
        for start, stop in zip(edges, edges[1:]):
            sets = [np.frombuffer(s, dtype=np.uint64) for s in table["shingles"].slice(start, stop - start).to_pylist()]
            for i, j in confirm(sets, percent):
                a.append(row[start + i])
                b.append(row[start + j])
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _confirmed_links(rows: DataFrame, wanted: DataFrame, likely: DataFrame, words_per_shingle: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` that join the rows of each group of ``likely(group, row)``, found on the full sets of ``wanted(row)``."""
    shingled = _written(rows.select("row", "text").join(wanted, "row").mapInArrow(
        lambda batches: _shingled(batches, words_per_shingle), "row bigint, shingles binary"))
    return _written(likely.hint("merge").join(shingled, "row").repartition("group").sortWithinPartitions("group")
                    .mapInArrow(lambda batches: _confirmed(batches, percent), "a bigint, b bigint"))


# ---------------------------------------------------------------- links between groups
def first_shingles(shingles: np.ndarray, percent: int, common: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """The first shingles of a set, rare ones before ``common`` ones by ``rank``; two similar sets share at least one."""
    at = np.minimum(np.searchsorted(common, shingles), len(common) - 1) if len(common) else np.zeros(len(shingles), dtype=np.int64)
    known = common[at] == shingles if len(common) else np.zeros(len(shingles), dtype=bool)
    last = shingles[known][np.argsort(rank[at[known]])]
    return np.concatenate((shingles[~known], last))[:len(shingles) + percent * len(shingles) // -100 + 1]


def _firsts(batches: Iterator[pa.RecordBatch], words_per_shingle: int, percent: int, common: np.ndarray,
            rank: np.ndarray) -> Iterator[pa.RecordBatch]:
    known: dict[bytes, int] = {}
    for batch in portions(batches):
        if len(known) > 200_000:
            known.clear()
        sets = [shingle_set(t, words_per_shingle, known) for t in batch.column("text").to_pylist()]
        firsts = [first_shingles(s, percent, common, rank) for s in sets]
        ends = np.cumsum([0, *map(len, firsts)])
        flat = np.concatenate([*firsts, np.empty(0, dtype=np.uint64)]).view(np.int64)
        yield pa.RecordBatch.from_arrays([
            batch.column("row"), pa.array([len(s) for s in sets], pa.int32()),
            pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))], ["row", "size", "firsts"])


def between_groups(rows: DataFrame, placed: DataFrame, compared: DataFrame, words_per_shingle: int, percent: int) -> DataFrame:
    """``(group, row)``: every two rows of different components in ``placed(row, component)`` that can be similar enough.

    Rows that share a group of ``compared(group, row)`` are known not to be.

    Sets with ``percent`` of all shingles in common share some of their first
    ones, whatever the order. Rare shingles come first, so few documents meet. In
    each place where some meet, those of the largest component there are
    compared with the others only.
    """
    found = rows.select(F.explode("common").alias("shingle")).groupBy("shingle").count().orderBy(
        F.desc("count"), "shingle").limit(COMMON).toPandas()
    common = found["shingle"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(common)
    orders = rows.sparkSession.sparkContext.broadcast((common[order], -order))  # the most common come last
    firsts = rows.where("key is not null").select("row", "text").mapInArrow(
        lambda batches: _firsts(batches, words_per_shingle, percent, *orders.value), "row bigint, size int, firsts array<bigint>")
    here = Window.partitionBy("shingle")
    met = _written(firsts.join(placed.hint("merge"), "row").select(F.explode("firsts").alias("shingle"), "row", "size", "component")
                   .withColumn("least", F.min("component").over(here)).withColumn("greatest", F.max("component").over(here))
                   .where("least != greatest").drop("least", "greatest"))
    largest = met.groupBy("shingle", "component").count().groupBy("shingle").agg(F.max_by("component", "count").alias("largest"))
    one = met.join(largest, "shingle").where("component != largest").alias("one")
    two = met.alias("two")
    pairs = one.join(two, "shingle").where("one.component != two.component and (two.component = largest or one.row < two.row)").where(
        100 * F.least("one.size", "two.size") >= percent * F.greatest("one.size", "two.size"))
    pairs = pairs.groupBy(F.least("one.row", "two.row").alias("a"), F.greatest("one.row", "two.row").alias("b")).agg(
        F.count("*").alias("shared"), F.first(F.col("one.size") + F.col("two.size")).alias("sizes"),
        F.first(F.greatest("one.size", "two.size")).alias("larger"))
    # all that can be in common: the first shingles that are, and every later one of the larger set
    most = F.col("shared") + F.ceil(F.col("larger") * percent / 100) - 1
    pairs = _written(pairs.where((100 + percent) * most >= percent * F.col("sizes")).select("a", "b", "sizes"))
    # most of these differ a little too much; their codes show it without the sets, which take some 20 times as much room
    code = lambda end: rows.select(F.col("row").alias(end), F.col("parity").alias(f"parity_{end}"))
    differ = _least_differences("parity_a", "parity_b")
    pairs = _written(pairs.join(code("a"), "a").join(code("b"), "b").where(
        (100 + percent) * differ <= (100 - percent) * F.col("sizes")).select("a", "b"))
    known = pairs.join(compared.withColumnRenamed("row", "a"), "a").join(
        compared.withColumnRenamed("row", "b"), ["group", "b"], "left_semi").select("a", "b")
    numbered = pairs.join(known, ["a", "b"], "left_anti").withColumn("group", F.monotonically_increasing_id())  # before rows are doubled
    return _written(numbered.select("group", F.explode(F.array("a", "b")).alias("row")))


def near_duplicates(docs: DataFrame, words_per_shingle: int = 5, percent: int = 80, trees: int = 10,
                    most_rows: int = 2000, most_shingles: int = 4_000_000, levels: int = 16) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs(doc_id, text)``.

    Documents are linked if their sets of word shingles share at least
    ``percent`` of all shingles in either; ``component_id`` is the smallest
    doc_id that links lead to, and ``kept`` marks its row. A text of fewer words
    is one shingle. Texts without words are linked with nothing. Rows with a
    null doc_id are linked too, but name no component unless all its ids are
    null. More ``trees`` leave fewer links to be found between groups at the
    end; the result is the same.
    """
    spark = docs.sparkSession
    ship_package(spark)
    bound_arrow_batches(spark)
    similarity = percent / 100
    rows = described(docs, words_per_shingle)
    sets = _written(rows.where("key is not null").groupBy("key").agg(F.min("row").alias("row"), F.min("doc_id").alias("least")))
    single = _written(rows.select("row", "n_shingles", "sketch", "tokens").join(sets.select("row"), "row", "left_semi"))
    nodes = small_nodes(single, similarity, trees, most_rows, most_shingles, levels)
    likely = (nodes.repartition("node").sortWithinPartitions("node")
              .mapInArrow(lambda batches: _likely(batches, similarity), "group bigint, row bigint").distinct())
    likely = _written(likely)
    # merged at every size, so that needs grow in proportion; small tables pay for it with a shuffle that a broadcast would spare
    links = _confirmed_links(rows, likely.select("row").distinct().hint("merge"), likely, words_per_shingle, percent)
    place = lambda links: _written(sets.join(connected_components(links), F.col("row") == F.col("node"), "left").withColumn(
        "component", F.coalesce("component", "row")))
    placed = place(links)
    others = between_groups(rows, placed.select("row", "component"), likely, words_per_shingle, percent)
    if not others.isEmpty():
        # few rows as a rule, so that most texts stay where they are
        missed = _confirmed_links(rows, _written(others.select("row").distinct()), others, words_per_shingle, percent)
        if not missed.isEmpty():
            placed = place(links.unionByName(missed))
    least = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    named = placed.select("key", "component").join(least, "component").select("key", "component_id")
    return rows.select("doc_id", "n_shingles", "key").join(named, "key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
