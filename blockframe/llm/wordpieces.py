"""SentencePiece encoding and decoding with shared-prefix dynamic programming.

Text is cut into marked words, each with the space mark before it. The
distinct words of a batch are sorted and walked like a trie, depth first: what
was worked out for the characters of one word serves the next as far as both
begin alike.

The given models merge pairs by rank, so the best path isn't the one with the
largest sum of scores. Instead the forward step finds the one piece with which
the encoding of each prefix ends: a piece follows another only if merging the
text of both gives back exactly these two. This is what the merges themselves
would leave, in time linear in the word.
"""

from __future__ import annotations

import heapq
import os
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from blockframe.llm.batches import portions
from blockframe.llm.vocabulary import WordIds, joined, strings

MARK = "▁"
SPACED = r"( *[^ \n]+| +)"
KEPT_PAIRS = 400_000
PORTION_BYTES = 8 << 20


class PieceModel:
    """A pair-merging SentencePiece model with byte fallback."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=path)
        pieces = [model.id_to_piece(i) for i in range(model.vocab_size())]
        self.ids, self.rank, self.byte, self.text = {}, {}, {}, []
        for i, piece in enumerate(pieces):
            if model.is_byte(i):
                self.byte[int(piece[3:5], 16)] = i
                self.text.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                self.text.append(b"")
            else:
                self.ids[piece], self.rank[piece] = i, -model.get_score(i)
                self.text.append(piece.replace(MARK, " ").encode())
        self.text = pa.array(self.text, pa.binary())
        self.longest = max(map(len, self.ids), default=1)
        self.joined = {piece[i:i + 2] for piece in self.ids for i in range(len(piece) - 1)}
        self.follows: dict[tuple[str, str], bool] = {}
        self.parts = WordIds(self._encode_parts)
        self.words = WordIds(self._encode_words)

    def merge(self, text: str) -> list[str]:
        """Pieces left after merging neighbours, the best-ranked pair first, from the left among equals."""
        parts, after, before = list(text), list(range(1, len(text) + 1)), list(range(-1, len(text) - 1))
        heap: list[tuple[float, int, str]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(parts):
                pair = parts[i] + parts[after[i]]
                if pair in self.rank:
                    heapq.heappush(heap, (self.rank[pair], i, pair))

        for i in range(len(parts)):
            offer(i)
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if not parts[i] or j >= len(parts) or parts[i] + parts[j] != pair:
                continue
            parts[i], parts[j], after[i] = pair, "", after[j]
            if after[j] < len(parts):
                before[after[j]] = i
            offer(before[i])
            offer(i)
        return [p for p in parts if p]

    def _fits(self, left: str, piece: str) -> bool:
        key = (left, piece)
        if key not in self.follows:
            self.follows[key] = self.merge(left + piece) == [x for x in key if x]
        return self.follows[key]

    def _piece_ids(self, pieces: list[str]) -> list[int]:
        ids = []
        for piece in pieces:
            found = self.ids.get(piece)
            ids.extend([found] if found is not None else [self.byte[b] for b in piece.encode()])
        return ids

    def _encode_sorted(self, words: list[str]) -> dict[str, list[int]]:
        """Encode distinct words with at most one mark, sorted, sharing the steps of common prefixes."""
        known = {}
        last = [""]  # last[i]: final piece of the encoding of the first i characters
        previous = ""
        for word in words:
            same = len(os.path.commonprefix([previous, word]))
            del last[same + 1:]
            for end in range(same + 1, len(word) + 1):
                for start in range(end - 1, max(0, end - self.longest) - 1, -1):
                    piece = word[start:end]
                    if (end - start == 1 or piece in self.ids) and self._fits(last[start], piece):
                        last.append(piece)
                        break
            pieces, at = [], len(word)
            while at:
                pieces.append(last[at])
                at -= len(last[at])
            known[word] = self._piece_ids(pieces[::-1])
            previous = word
        return known

    def _encode_parts(self, parts: list[str]) -> pa.ListArray:
        if len(self.follows) > KEPT_PAIRS:
            self.follows = {}
        runs = [p for p in parts if p.startswith(MARK * 2)]  # their marks merge last, so prefixes say little
        known = self._encode_sorted(sorted(set(parts).difference(runs)))
        known.update((p, self._piece_ids(self.merge(p))) for p in runs)
        return pa.array([known[p] for p in parts], pa.list_(pa.int32()))

    def _parts(self, word: str) -> list[str]:
        """Cut a word between characters that no piece holds side by side: nothing merges across."""
        if word.isascii() and word.isalpha() or word[0] == MARK and word[1:].isalpha():
            return [word]
        joined, at, parts = self.joined, 0, []
        for i in range(1, len(word)):
            if word[i - 1:i + 1] not in joined:
                parts.append(word[at:i])
                at = i
        parts.append(word[at:])
        return parts

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        parts = pa.array([self._parts(w.replace(" ", MARK)) for w in words], pa.list_(pa.string()))
        known = self.parts.of(parts.values)
        return pa.ListArray.from_arrays(known.offsets.take(parts.offsets), known.values)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """32-bit ids of each string."""
        marked = pc.binary_join_element_wise("", pc.replace_substring(texts, MARK, " "), " ")
        # each word now ends with a line break, so an empty word stands for a line break of the text
        lines = pc.binary_slice(pc.replace_substring_regex(marked, SPACED, "\\1\n").cast(pa.binary()), 0, -1)
        split = pc.split_pattern(pc.if_else(pc.equal(texts, ""), None, lines.cast(pa.string())), "\n")
        coded = split.values.dictionary_encode()
        words = pc.if_else(pc.equal(coded.dictionary, ""), "\n", coded.dictionary)
        return joined(self.words.of(words), coded.indices, split.offsets)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids."""
        taken = self.text.take(ids.values)
        ends = pa.Array.from_buffers(pa.int32(), len(taken) + 1, [None, taken.buffers()[1]]).take(ids.offsets)
        texts = pa.Array.from_buffers(pa.binary(), len(ids), [None, ends.buffers()[1], taken.buffers()[2]])
        return pc.replace_substring_regex(strings(texts), r"\A ", "")


@lru_cache(maxsize=1)
def _model(path: str | None) -> PieceModel:
    """One model per worker process, so that later tasks know the words of earlier ones."""
    return PieceModel(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def _coded(texts: pa.Array, model: PieceModel) -> pa.Array:
    """The ids of each text, and whether they decode to it."""
    kind = pa.struct({"ids": pa.list_(pa.int32()), "round_trip": pa.bool_()})
    found = []
    for some in portions([pa.record_batch({"text": texts.cast(pa.binary())})], size=PORTION_BYTES):
        text = strings(some.column("text"))
        ids = model.encode(text)
        same = pc.equal(model.decode(ids), pc.replace_substring(text, MARK, " "))
        found.append(pa.StructArray.from_arrays([ids, same], fields=list(kind)))
    return pa.concat_arrays(found) if found else pa.array([], kind)


def encode(text: Column, model: str | None = None) -> Column:
    """Piece ids of each whole text and a check: ``struct<ids: array<int>, round_trip: boolean>``.

    ``round_trip`` tells whether decoding the ids gives the text back, with
    space marks as spaces. Null and empty texts have no ids. ``model`` is the
    path of a pair-merging model on every executor (``piece_bpe_32k.model`` in
    ``$TOKENIZER_DIR`` by default).
    """
    @F.arrow_udf("struct<ids: array<int>, round_trip: boolean>")
    def udf(texts: pa.Array) -> pa.Array:
        return _coded(texts, _model(model))

    return udf(text)


def decode(ids: Column, model: str | None = None) -> Column:
    """The text of piece ids; a space mark in the original comes back as a space. Null stays null."""
    @F.arrow_udf("string")
    def udf(rows: pa.Array) -> pa.Array:
        whole = pa.array([], rows.type) if not len(rows) else pa.concat_arrays([rows.fill_null([])])
        return pc.if_else(rows.is_valid(), _model(model).decode(whole), None)

    return udf(ids)
