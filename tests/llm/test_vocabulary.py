"""Ids put together from distinct words equal those the tokenizer libraries give for whole texts."""

import os
import random

import pyarrow as pa
from pyspark.sql import functions as F

from blockframe.llm import packing, wordpieces
from blockframe.llm.vocabulary import WordIds, strings

# made-up fragments around which tokenizers have rules of their own
FRAGMENTS = ["a", "B", "\u00e9", "\u0130", "\u00f1", "'", "s", "'s", "'S", "t", ".", "$", "5", "12", " ", "  ", "\n", "\t", "\u00a0",
             "<|endoftext|>", "<|", "|>", "\u00df", "\u4e2d", "\ud55c", "\u0301", "\u017f", "\u00b2", "\u01c5", "\x00", "-", "LL",
             "\u2581", ").", "http", "://", "the"]


def _texts(n: int) -> list[str]:
    chance = random.Random(3)
    return ["".join(chance.choices(FRAGMENTS, k=chance.randint(0, 9))) for _ in range(n)] + ["", "\n", " ", "\n\n", " \n ", "a\n", "\na"]


def test_word_ids_equal_the_library():
    coder = packing.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    letters = [f"x{chr(c)}.{chr(c)}a," for c in range(1, 0x11000) if not 0xD800 <= c < 0xE000]
    texts = _texts(5000) + letters
    want = [e.ids for e in coder.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    assert coder.encode(pa.array(texts)).to_pylist() == want


def test_piece_ids_equal_the_library_and_decode():
    from sentencepiece import SentencePieceProcessor
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, texts = wordpieces.PieceModel(path), _texts(5000)
    ids = model.encode(pa.array(texts))
    assert ids.to_pylist() == SentencePieceProcessor(model_file=path).encode(texts, num_threads=1)
    assert model.decode(ids).to_pylist() == [t.replace("\u2581", " ") for t in texts]


def test_null_ids_decode_to_null(spark):
    rows = spark.createDataFrame([(1, None), (2, []), (3, [3 + 32, 3 + 98])], "n int, ids array<int>")
    found = {r.n: r.back for r in rows.select("n", wordpieces.decode(F.col("ids")).alias("back")).collect()}
    assert found == {1: None, 2: "", 3: "b"}  # ids 3 to 258 are single bytes


def test_forgotten_words_are_encoded_again():
    asked = []

    def lengths(words: list[str]) -> pa.ListArray:
        asked.extend(words)
        return pa.array([[len(w)] for w in words], pa.list_(pa.int32()))

    known = WordIds(lengths, most=2)
    for words in (["a", "bb", "a"], ["bb", "ccc"], ["a", "ccc", "dddd"]):
        assert known.of(pa.array(words)).to_pylist() == [[len(w)] for w in words]
    assert asked == ["a", "bb", "ccc", "a", "ccc", "dddd"]


def test_invalid_bytes_are_replaced():
    assert strings(pa.array([b"a\xff", None, b"b"])).to_pylist() == ["a\ufffd", "", "b"]
