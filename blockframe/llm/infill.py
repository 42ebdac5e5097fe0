"""Fill-in-the-middle: cut texts in three and move the middle to the end.

Cuts fall between tokens, a token being a run of the letters A-Z or any other
single character, so a text's tokens must be counted before it can be cut. A
rolling hash over the last few bytes splits texts into chunks where their
content says so; passages that several texts share therefore give the same
chunks. Each chunk is summarised once per task in a cache keyed by its bytes:
tokens, characters, and whether it begins or ends within letters. Summaries
add up, less one token where letters run on across a chunk border, and only
the two chunks that hold a cut are read token by token.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockframe.llm.batches import portions
from blockframe.session import bound_arrow_batches, ship_package

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
TOKEN = re.compile(rb"[A-Za-z]+|[^A-Za-z\x80-\xbf]")  # in UTF-8, each character has one byte outside 80-BF
INNER_BYTES = bytes(range(0x80, 0xC0))

WINDOW = 16             # bytes that decide on a chunk border
CHUNK_BITS = 8          # chunks have 2^8 bytes on average
CACHED_CHUNKS = 50_000


class Summary(NamedTuple):
    tokens: int
    chars: int
    first_letter: bool
    last_letter: bool


def characters(data: bytes) -> int:
    return len(data.translate(None, INNER_BYTES))


def _letter(byte: int) -> bool:
    return 65 <= byte <= 90 or 97 <= byte <= 122


class ChunkCache:
    """Summaries by chunk content; emptied when full, which costs time but no result."""

    def __init__(self) -> None:
        self.known: dict[bytes, Summary] = {}

    def __call__(self, chunk: bytes) -> Summary:
        found = self.known.get(chunk)
        if found is None:
            if len(self.known) >= CACHED_CHUNKS:
                self.known.clear()
            found = Summary(sum(1 for _ in TOKEN.finditer(chunk)), characters(chunk), _letter(chunk[0]), _letter(chunk[-1]))
            if len(chunk) <= 16 << CHUNK_BITS:
                self.known[chunk] = found
        return found


def borders(data: bytes) -> list[int]:
    """Ends of the chunks of a text, the last one being its length.

    A border depends on the ``WINDOW`` bytes before it alone. It never splits a
    character, and of neighbouring places that qualify the first counts, so
    that a single repeated byte makes no chunks of its own.
    """
    codes = np.frombuffer(data, dtype=np.uint8)
    if len(codes) <= WINDOW:
        return [len(data)]
    rolling, factor, width = (codes.astype(np.uint32) + np.uint32(1)) * np.uint32(2654435761), 0x01000193, 1
    while width < WINDOW:  # hashes of twice as many bytes from two neighbouring ones
        rolling = rolling[width:] + rolling[:-width] * np.uint32(factor)
        factor, width = factor * factor % 2**32, 2 * width
    cut = (rolling >> np.uint32(32 - CHUNK_BITS)) == 0
    cut[1:] &= ~cut[:-1]
    ends = np.flatnonzero(cut) + WINDOW
    ends = ends[ends < len(codes)]
    ends = ends[(codes[ends] & 0xC0) != 0x80]
    return [*ends.tolist(), len(data)]


class Tokens:
    """Token counts of one text, added up from its chunks."""

    def __init__(self, data: bytes, cache: ChunkCache) -> None:
        self.data = data
        self.starts, self.before, self.chars, self.joined = [0], [0], [0], []
        letter = False
        for end in borders(data) if data else ():
            start = self.starts[-1]
            part = cache(data[start:end])
            run_on = letter and part.first_letter  # the chunk's first token began in the one before
            self.joined.append(run_on)
            self.starts.append(end)
            self.before.append(self.before[-1] + part.tokens - run_on)
            self.chars.append(self.chars[-1] + part.chars)
            letter = part.last_letter
        self.n = self.before[-1]

    def place(self, token: int) -> tuple[int, int]:
        """Byte and character at which a token begins; those of the text's end for token ``n``."""
        if token >= self.n:
            return len(self.data), self.chars[-1]
        k = int(np.searchsorted(self.before, token, side="right")) - 1
        chunk = self.data[self.starts[k]:self.starts[k + 1]]
        inside = next(islice(TOKEN.finditer(chunk), token - self.before[k] + self.joined[k], None)).start()
        return self.starts[k] + inside, self.chars[k] + characters(chunk[:inside])


def rearrange(data: bytes, name: str, cache: ChunkCache, seed: int = 1, plain_percent: int = 10,
              suffix_first_percent: int = 20) -> tuple[int, str, int | None, int | None, bytes]:
    """``(tokens, form, prefix characters, middle characters, output)`` of one text.

    All choices follow from the SHA-256 of ``seed:name``.
    """
    tokens = Tokens(data, cache)
    digest = hashlib.sha256(f"{seed}:{name}".encode()).hexdigest()
    one, two, rate, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not data or rate % 100 >= 100 - plain_percent or any(mark in data for mark in (PREFIX, SUFFIX, MIDDLE)):
        return tokens.n, "plain", None, None, data
    (a, a_chars), (b, b_chars) = map(tokens.place, sorted((one % (tokens.n + 1), two % (tokens.n + 1))))
    before, middle, after = data[:a], data[a:b], data[b:]
    if order % 100 < suffix_first_percent:
        form, parts = "spm", (SUFFIX, after, PREFIX, before, MIDDLE, middle)
    else:
        form, parts = "psm", (PREFIX, before, SUFFIX, after, MIDDLE, middle)
    return tokens.n, form, a_chars, b_chars - a_chars, b"".join(parts)


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10,
                   suffix_first_percent: int = 20) -> DataFrame:
    """``(doc_id, n, form, prefix_chars, middle_chars, output)`` for every row of ``docs(doc_id, text)``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain``: the text as it is, for a share of the texts, for null
    and empty ones (``output`` is then empty), and for those that hold a marker
    themselves. Every row gives a row; equal doc_ids make equal choices, and a
    null doc_id chooses like an empty name. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    bound_arrow_batches(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = ChunkCache()
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
        for batch in portions(batches):
            names = ["" if i is None else str(i) for i in batch.column("doc_id").to_pylist()]
            rows = [rearrange(t or b"", name, cache, seed, plain_percent, suffix_first_percent)
                    for name, t in zip(names, batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    made = docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, f"doc_id {id_type}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output binary")
    return made.withColumn("output", F.col("output").cast("string"))


def restore(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` rearranged."""
    middle = F.substring_index(output, "<M>", -1)
    head = F.substring_index(output, "<M>", 1)
    psm = F.concat(F.substring(F.substring_index(head, "<S>", 1), 4, 2**31 - 1), middle,
                   F.substring_index(head, "<S>", -1))
    spm = F.concat(F.substring_index(head, "<P>", -1), middle,
                   F.substring(F.substring_index(head, "<P>", 1), 4, 2**31 - 1))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
