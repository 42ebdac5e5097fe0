"""Fill-in-the-middle against whole-text tokenising and an exact round trip. All texts are made up."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from blockframe.llm import infill

TOKEN = re.compile("[A-Za-z]+|[^A-Za-z]", re.S)


def _text(rng):
    parts = ["river ", "Über", "naïve", "漢字", "\n", "  ", "x1", "word", "🙂", "<P", "S>", "<", "shared passage of many words, "]
    return "".join(rng.choice(parts) for _ in range(rng.choice([0, 1, 2, 5, 40, 600])))


def _expected(name, text):
    tokens = TOKEN.findall(text)
    h = hashlib.sha256(f"1:{name}".encode()).hexdigest()
    h = [int(h[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text
    a, b = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    p, m, s = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    form, out = ("spm", f"<S>{s}<P>{p}<M>{m}") if h[3] % 100 < 20 else ("psm", f"<P>{p}<S>{s}<M>{m}")
    return len(tokens), form, len(p), len(m), out


def test_cuts_equal_whole_text_tokens(spark, documents):
    rng = random.Random(6)
    rows = [(i, _text(rng), "s") for i in range(600)] + [
        (1000, None, "s"), (1001, "", None), (1002, "a" * 500_000, "s"), (1003, "ab " * 100_000, "s"),
        (None, "no name", "s"), (7, "holds <M> itself", "s")]
    made = infill.fill_in_middle(documents(rows)).withColumn("back", infill.restore(F.col("output"), F.col("form")))
    key = lambda r: tuple(str(x) for x in r)
    want = sorted(((i, *_expected("" if i is None else i, t or ""), t or "") for i, t, _ in rows), key=key)
    got = sorted((tuple(r) for r in made.collect()), key=key)
    assert got == want
    assert {r[2] for r in got} == {"plain", "psm", "spm"}
    assert infill.fill_in_middle(documents([])).count() == 0


def test_shared_passages_share_chunks():
    rng = random.Random(7)
    passage = "".join(rng.choice("abcdefgh ") for _ in range(20_000)).encode()
    cache = infill.ChunkCache()
    infill.Tokens(passage, cache)
    known = len(cache.known)
    infill.Tokens(b"another beginning " + passage, cache)
    assert known > 20 and len(cache.known) <= known + 2
