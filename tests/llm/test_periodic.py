"""Runs of repeating words against a plain search. All texts are made up for the tests."""

import hashlib
import random

import numpy as np

from blockframe.llm import periodic


def _plain_runs(words, repeats=4, least=6):
    """Every maximal stretch by trying all periods at all places."""
    runs, n = {}, len(words)
    for p in range(1, n // repeats + 1):
        i = p
        while i < n:
            if words[i] != words[i - p]:
                i += 1
                continue
            start = i - p
            while i < n and words[i] == words[i - p]:
                i += 1
            if i - start >= max(least, repeats * p):
                runs.setdefault((start, i - start), p)  # the smallest period comes first
    return sorted((s, length, p) for (s, length), p in runs.items())


def _words(rng):
    out = [rng.choice("abcd") for _ in range(rng.randrange(12))]
    for _ in range(rng.randrange(4)):
        part = [rng.choice("abc") for _ in range(rng.randrange(1, 9))]
        out += (part * rng.randrange(2, 7))[:rng.randrange(1, 60)] + [rng.choice("abcd") for _ in range(rng.randrange(5))]
    return out


def test_runs_equal_a_plain_search():
    rng = random.Random(4)
    for repeats in (3, 4):
        texts = [_words(rng) for _ in range(1500)]
        sizes = np.array([len(t) for t in texts])
        got = periodic.find_runs(np.array([ord(w) for t in texts for w in t]), sizes, repeats)
        start, want = 0, []
        for t in texts:
            want += [(s + start, length, p) for s, length, p in _plain_runs(t, repeats)]
            start += len(t)
        assert [tuple(r) for r in got.tolist()] == want and len(want) > 300


def test_collapsed_texts_and_report(spark, documents):
    rng = random.Random(5)
    rows = [(i, "\n".join(_words(rng)), "s") for i in range(300)]
    rows += [(1000, None, "s"), (1001, "", None), (1002, " \t ", "s"), (None, "go " * 7, "s"), (5, "a b", "s"),
             (1003, "x " * 300_000, "s")]
    got = periodic.collapse_runs(documents(rows))
    assert got.count() == len(rows)
    by_id = {r.doc_id: r for r in got.collect() if r.doc_id != 5}
    report = {r.doc_id: r for r in periodic.run_report(got).collect()}
    for i, text, _ in rows:
        if i == 5:
            continue
        words = (text or "").split()
        runs = [(0, 300_000, 1)] if i == 1003 else _plain_runs(words)
        gone = {k for s, length, p in runs for k in range(s + p, s + length)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert ([tuple(r) for r in by_id[i].runs], by_id[i].collapsed) == (runs, kept)
        top = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        want = (*top, 1000 * top[1] // top[2]) if top else (None,) * 4
        r = report[i]
        assert (r.n_runs, r.start, r.length, r.period, r.exponent_milli) == (len(runs), *want)
        lines = "".join(f"{s},{length},{p}\n" for s, length, p in runs)
        assert r.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert r.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()
    assert periodic.run_report(periodic.collapse_runs(documents([]))).collect() == []
