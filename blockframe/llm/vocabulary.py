"""Texts put together from the ids of their distinct words, each encoded once."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc

KEPT_WORDS = 600_000


def strings(texts: pa.Array) -> pa.Array:
    """UTF-8 texts of a binary column: null as empty, invalid bytes replaced."""
    texts = texts.fill_null(b"")
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())


def joined(ids: pa.ListArray, parts: pa.Array, offsets: pa.Array) -> pa.ListArray:
    """For each stretch of ``parts`` between two ``offsets``, the lists in ``ids`` that they number, end to end."""
    taken = ids.take(parts)
    return pa.ListArray.from_arrays(taken.offsets.take(offsets), taken.values)


class WordIds:
    """Ids of words under ``encode``, kept between calls until there are more than ``most`` words."""

    def __init__(self, encode: Callable[[list[str]], pa.ListArray], most: int = KEPT_WORDS):
        self.encode, self.most = encode, most
        self.words, self.ids = pa.array([], pa.string()), encode([])

    def of(self, words: pa.Array) -> pa.ListArray:
        """The ids of each word; a word may come more than once."""
        coded = words.dictionary_encode()
        if len(self.words) > self.most:
            self.words, self.ids = self.words[:0], self.ids[:0]
        places = pc.index_in(coded.dictionary, self.words)
        if places.null_count:
            new = coded.dictionary.filter(places.is_null())
            added = pa.array(range(len(self.words), len(self.words) + len(new)), pa.int32())
            places = pc.replace_with_mask(places, places.is_null(), added)
            self.words = pa.concat_arrays([self.words, new])
            self.ids = pa.concat_arrays([self.ids, self.encode(new.to_pylist())])
        return self.ids.take(places.take(coded.indices))
