"""Best-fit packing of tokenised documents into fixed-length sequences.

Pieces are spread over shards by a hash of their row, and each shard is packed
on its own; since a shard holds thousands of pieces, the one part-filled
sequence it may end with hardly counts. Within a shard, a best-fit packing is
the first incumbent. If it needs more sequences than the token count demands,
bin completion looks for better: the largest piece left opens a sequence,
undominated fillings of the rest are tried tightest first, and a branch is cut
once its waste shows that it can't beat the incumbent.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, bisect_right, insort
from functools import lru_cache
from unicodedata import is_normalized, normalize

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockframe.llm.batches import portions
from blockframe.llm.vocabulary import WordIds, joined, strings
from blockframe.session import bound_arrow_batches, ship_package
from blockframe.sinks.storage import run_folder

PORTION_BYTES = 12 << 20
NO_LETTERS = r"([^a-zA-Z\x{80}-\x{10ffff}]+)"


@lru_cache(maxsize=1)
def _uncut() -> str:
    """Pattern of what words hold that can't be cut at their letters.

    The tokenizer has rules of its own for apostrophes, special tokens and
    marks, and some letters become a letter and a mark when it normalises them.
    """
    split = [c for c in map(chr, range(128, 0x30000)) if c.isalpha() and not normalize("NFC", c).lower().isalpha()]
    return rf"'|<\||[{''.join(split)}]|[^\x00-\x7f\pL]"


class WordEncoder:
    """Token ids of texts under a tokenizer that never joins words across white space.

    The ids of a word, or of its runs of letters, don't depend on what stands
    beside them. So each distinct run is encoded once, and texts are put
    together from the stored ids.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves in the model
        self.shown = {b: 256 + i for i, b in enumerate(sorted(set(range(256)).difference(shown)))}
        self.words = WordIds(self._encode_words)

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """A word of small letters needs no normalising and no cuts, so it goes straight to the model."""
        merge, ids, others = self.tokenizer.model.tokenize, {}, []
        for word in words:
            if word.isalpha() and word == word.lower() and is_normalized("NFC", word):
                shown = word if word.isascii() else word.encode().decode("latin-1").translate(self.shown)
                ids[word] = [token.id for token in merge(shown)]
            else:
                others.append(word)
        found = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        ids.update((word, e.ids) for word, e in zip(others, found))
        return pa.array([ids[word] for word in words], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Unsigned 32-bit ids of each string."""
        split = pc.ascii_split_whitespace(texts)
        coded = split.values.dictionary_encode()
        words = coded.dictionary
        # the tokenizer lower-cases anyway; only its special tokens are told apart by case
        words = pc.if_else(pc.match_substring(words, "<|"), words, pc.ascii_lower(words))
        cut = pc.replace_substring_regex(words, NO_LETTERS, r" \1 ")
        parts = pc.split_pattern(pc.if_else(pc.match_substring_regex(words, _uncut()), words, cut), " ")
        known = self.words.of(parts.values)
        ids = pa.ListArray.from_arrays(known.offsets.take(parts.offsets), known.values)
        return joined(ids, coded.indices, split.offsets)


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    """One encoder per worker process, so that later tasks know the words of earlier ones."""
    return WordEncoder(path)


def pieces(docs: DataFrame, tokenizer: str | None = None, length: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenise ``docs(doc_id, text)``; one row per piece of at most ``length`` tokens.

    ``tokenizer`` is the path of a ``tokenizers`` file on every executor
    (``word_bpe_49k.json`` in ``$TOKENIZER_DIR`` by default). Every document
    ends with ``end_id``, so a null or empty text has one token. ``start``
    counts the document's ids before the piece.
    """
    ship_package(docs.sparkSession)
    bound_arrow_batches(docs.sparkSession)
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches):
        encoder = _encoder(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        for batch in portions(batches, size=PORTION_BYTES):
            rows = []
            coded = encoder.encode(strings(batch.column("text")))
            data = coded.values.to_numpy().astype("<u4").tobytes()
            ends = (4 * coded.offsets.to_numpy().astype(np.int64)).tolist()
            for doc, first, last in zip(batch.column("doc_id").to_pylist(), ends, ends[1:]):
                ids = data[first:last] + end
                for i in range(0, len(ids), 4 * length):
                    part = ids[i:i + 4 * length]
                    rows.append((doc, i // (4 * length), i // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (batch.schema.types[0], pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Largest first, each into the fullest sequence that still has room."""
    bins: list[list[int]] = []
    room: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        at = bisect_left(room, (size, -1))
        if at == len(room):
            bins.append([])
            left, b = capacity, len(bins) - 1
        else:
            left, b = room.pop(at)
        bins[b].append(size)
        insort(room, (left - size, b))
    return bins


def fullest(sizes: list[int], counts: dict[int, int], room: int) -> tuple[int, ...]:
    """Pieces, however many, that leave the least of ``room``; large ones go first.

    Bit ``n`` of ``sums`` tells whether the pieces seen so far can add up to ``n``.
    """
    sums, seen = 1, []
    within = (2 << room) - 1
    for at in range(bisect_right(sizes, room) - 1, -1, -1):
        size = sizes[at]
        for _ in range(min(counts[size], room // size)):
            more = (sums | sums << size) & within
            if more == sums:
                break
            seen.append((size, sums))
            sums = more
        if sums >> room:
            break
    total, chosen = sums.bit_length() - 1, []
    for size, before in reversed(seen):
        if not before >> total & 1:
            chosen.append(size)
            total -= size
    return tuple(reversed(chosen))


def fillings(sizes: list[int], counts: dict[int, int], room: int, most: int = 3) -> list[tuple[int, ...]]:
    """Undominated ways to fill ``room`` from the sorted distinct ``sizes``, least waste first.

    A filling is dominated if a single larger piece that still fits could take
    the place of one of its pieces, so after all but the last piece the largest
    that fits is the only choice. Up to ``most`` pieces are combined at once, and
    what room is left after them is filled as far as it can be. The fullest of any
    number of pieces is added if none of these fillings is full, and is the only
    one if it is full and so many pieces can't be.
    """
    best = fullest(sizes, counts, room) if sizes and sizes[-1] * most < room else ()
    if sum(best) == room:
        return [best]
    found: dict[int, tuple[int, ...]] = {}

    def close(chosen: tuple[int, ...], left: int) -> None:
        if left >= sizes[0]:
            rest = counts | {s: counts[s] - chosen.count(s) for s in chosen}
            more = fullest(sizes, rest, left)
            chosen, left = chosen + more, left - sum(more)
        found.setdefault(left, chosen)

    def extend(chosen: tuple[int, ...], left: int, top: int) -> None:
        at = bisect_right(sizes, min(left, top)) - 1
        while at >= 0 and counts[sizes[at]] <= chosen.count(sizes[at]):
            at -= 1
        if at < 0:
            found.setdefault(left, chosen)
            return
        last = chosen + (sizes[at],)
        if len(last) == most or left == sizes[at]:
            close(last, left - sizes[at])
        else:
            extend(last, left - sizes[at], sizes[at])
        if 0 in found or len(chosen) + 1 >= most:
            return
        for other in range(at - 1, max(at - 24, -1), -1):
            if counts[sizes[other]] > chosen.count(sizes[other]):
                extend(chosen + (sizes[other],), left - sizes[other], sizes[other])
            if 0 in found:
                return

    extend((), room, room)
    if 0 not in found and sizes and sizes[0] <= room:
        best = best or fullest(sizes, counts, room)
        found.setdefault(room - sum(best), best)
    return [found[w] for w in sorted(found)]


def pack(sizes: list[int], capacity: int, effort: int | None = None) -> list[list[int]]:
    """Sizes grouped into as few sequences as found; always complete.

    The search for something better than best-fit ends when the token count
    shows that nothing is, or after ``effort`` branches: by default four for each
    sequence, 4,000 at least.
    """
    best = best_fit(sizes, capacity)
    if effort is None:
        effort = max(4_000, 4 * len(best))
    total = sum(sizes)
    least = -(-total // capacity)
    tried = 0
    counts: dict[int, int] = {}
    for s in sizes:
        counts[s] = counts.get(s, 0) + 1
    order = sorted(counts)

    def take(filling, sign):
        for s in filling:
            had = counts.get(s, 0)
            counts[s] = had - sign
            if sign > 0 and had == 1:
                order.pop(bisect_left(order, s))
            elif sign < 0 and had == 0:
                insort(order, s)

    # each open sequence keeps the fillings not tried yet; waste is what filled ones leave over
    branch: list[list] = []
    waste = 0
    while len(best) > least and tried < effort:
        if not order and len(branch) < len(best):
            best = [list(b[1]) for b in branch]
        allowed = (len(best) - 1) * capacity - total
        if order and waste <= allowed:
            tried += 1
            largest = order[-1]
            take((largest,), 1)
            options = [(largest, *f) for f in fillings(order, counts, capacity - largest)]
            take((largest,), -1)
            branch.append([options, None, 0])
        while branch:
            options, chosen, left = branch[-1]
            if chosen:
                take(chosen, -1)
                waste -= left
            if options:
                chosen = options.pop(0)
                left = capacity - sum(chosen)
                take(chosen, 1)
                waste += left
                branch[-1][1:] = [chosen, left]
                break
            branch.pop()
        else:
            break
    return best


def assign(pieces: DataFrame, length: int = 4096, shard_rows: int = 8192) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``length`` tokens.

    Sequences have no gaps. Rows are dealt to shards of about ``shard_rows``
    evenly, repeated rows too, so no shard grows with the input. All columns
    are kept.
    """
    spark = pieces.sparkSession
    path = run_folder(spark, "pieces")
    pieces.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.schema(pieces.schema.add("_row", "long")).parquet(path)
    shards = max(1, round(stored.count() / shard_rows))
    capacity = length

    def place(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["length", "_row"], ascending=[False, True], ignore_index=True)
        waiting: dict[int, list[int]] = {}
        for i, size in enumerate(frame["length"].tolist()):
            waiting.setdefault(size, []).append(i)
        sequence, offset = np.empty(len(frame), np.int64), np.empty(len(frame), np.int64)
        base = int(frame["_shard"].iloc[0]) << 32
        for b, sizes in enumerate(pack(frame["length"].tolist(), capacity)):
            at = 0
            for size in sizes:
                i = waiting[size].pop()
                sequence[i], offset[i] = base + b, at
                at += size
        return frame.assign(sequence_id=sequence, offset=offset)[out]

    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    out = schema.fieldNames()
    return (stored.withColumn("_shard", F.pmod(F.xxhash64("_row"), F.lit(shards)))
            .groupBy("_shard").applyInPandas(place, schema))


def pack_documents(docs: DataFrame, tokenizer: str | None = None, length: int = 4096) -> DataFrame:
    """Tokenise and pack ``docs(doc_id, text)``: one row per piece with its place.

    Repeated rows are packed each; a null doc_id stays null.
    """
    return assign(pieces(docs, tokenizer, length), length)
