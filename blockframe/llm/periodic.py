"""Periodic runs: stretches in which the same few words come again and again.

The match lengths of a text against itself, one diagonal per lag, grow word by
word: if a word equals the one ``lag`` words before it, the match on that
diagonal is one longer than at the word before. Following every earlier
occurrence of a frequent word would take quadratic time, so diagonals are kept
sparse. Contexts of 1, 2, 4, ... words are numbered from those of half the
length, and a word follows only the nearest earlier occurrence of its context.
Within a run of period ``p``, that occurrence lies exactly ``p`` words back if
the context has between ``p`` and ``2 p - 1`` words. So each run shows as one
unbroken diagonal at one context length, and ends where the diagonal ends.
Contexts that occur once in their text are left out of all longer ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockframe.llm.batches import portions
from blockframe.session import bound_arrow_batches, ship_package

RUN = "struct<start:bigint,length:bigint,period:bigint>"


def find_runs(words: np.ndarray, sizes: np.ndarray, min_repeats: int = 4, min_words: int = 6) -> np.ndarray:
    """Maximal runs ``(start, length, period)`` of several texts, by start, then period.

    ``words`` holds the texts' word numbers one after the other, ``sizes`` the
    words of each text; starts count from the first text's first word. A run
    has at least ``min_words`` words and ``min_repeats`` (3 or more) periods,
    and ``period`` is its smallest.
    """
    if min_repeats < 3:
        raise ValueError("min_repeats must be 3 or more")
    ends = np.cumsum(sizes)
    text = np.repeat(np.arange(len(sizes)), sizes)
    found = [np.empty((0, 3), dtype=np.int64)]
    at, span = np.arange(len(words)), 1
    context = text * (int(words.max(initial=0)) + 1) + words
    while len(at):
        order = np.argsort(context, kind="stable")
        again = context[order[1:]] == context[order[:-1]]
        later, earlier = order[1:][again], order[:-1][again]
        lag = np.zeros(len(at), dtype=np.int64)
        lag[later] = at[later] - at[earlier]
        on = np.flatnonzero((2 * lag > span) & (lag <= span))
        if len(on):
            place, period = at[on], lag[on]
            new = np.flatnonzero(np.concatenate(
                ([True], (place[1:] != place[:-1] + 1) | (period[1:] != period[:-1]))))
            steps, period = np.diff(np.append(new, len(on))), period[new]
            length = steps + span - 1 + period
            run = np.stack([place[new] - period, length, period], axis=1)
            found.append(run[length >= np.maximum(min_words, min_repeats * period)])
        # contexts twice as long, of those that repeat and in texts long enough for their periods
        number = np.empty(len(at), dtype=np.int64)
        number[order] = np.concatenate(([0], np.cumsum(~again)))
        repeats = np.zeros(len(at), dtype=bool)
        repeats[later] = repeats[earlier] = True
        repeats &= sizes[text[at]] >= min_repeats * (span + 1)
        at, number = at[repeats], number[repeats]
        if not len(at):
            break
        half = np.minimum(np.searchsorted(at, at + span), len(at) - 1)
        whole = (at[half] == at + span) & (at + 2 * span <= ends[text[at]])
        context = (number * (int(number.max()) + 1) + number[half])[whole]
        at, span = at[whole], 2 * span
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(batches: Iterator[pa.RecordBatch], min_repeats: int, min_words: int) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches):
        texts = [(t or b"").split() for t in batch.column("text").to_pylist()]
        sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        seen: dict[bytes, int] = {}
        numbers = count()
        words = np.concatenate([np.empty(0, dtype=np.int64)] + [
            np.fromiter(map(seen.setdefault, t, numbers), dtype=np.int64, count=len(t)) for t in texts])
        runs = find_runs(words, sizes, min_repeats, min_words)
        starts = np.cumsum(sizes) - sizes
        # a word goes if a run has shown it before: after the first period of any run
        depth = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
        np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
        gone = np.cumsum(depth[:-1]) > 0
        owner = np.searchsorted(starts, runs[:, 0], side="right") - 1
        edges = np.searchsorted(owner, np.arange(len(texts) + 1))
        runs[:, 0] -= starts[owner]
        kept = []
        for i, t in enumerate(texts):
            if edges[i + 1] > edges[i]:
                drop = gone[starts[i]:starts[i] + sizes[i]].tolist()
                t = [w for w, d in zip(t, drop) if not d]
            kept.append(b" ".join(t))
        entries = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in range(3)], ["start", "length", "period"])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes), pa.ListArray.from_arrays(pa.array(edges, pa.int32()), entries),
             pa.array(kept, pa.binary())], ["doc_id", "n_words", "runs", "collapsed"])


def collapse_runs(docs: DataFrame, min_repeats: int = 4, min_words: int = 6) -> DataFrame:
    """``(doc_id, n_words, runs, collapsed)`` for every row of ``docs(doc_id, text)``.

    Words are what white space separates. ``runs`` lists every maximal run as
    ``(start, length, period)``, by start, then period; ``collapsed`` is the
    text's words, joined by one space, with only the first period of each run
    left. Null and empty texts have no runs and an empty ``collapsed``. Every
    row gives a row, repeated and null doc_ids too; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    bound_arrow_batches(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        lambda batches: _collapse(batches, min_repeats, min_words),
        f"doc_id {id_type}, n_words bigint, runs array<{RUN}>, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


def run_report(collapsed: DataFrame) -> DataFrame:
    """Per row of ``collapse_runs``: the number of runs, the run with the most repeats, and digests.

    ``exponent_milli`` is a thousand times length / period, rounded down; of
    equal ones, the run that starts first counts, then the shorter period.
    """
    most = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("s"), (-r["period"]).alias("p"),
        r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    report = collapsed.select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), most.alias("m"),
                              F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                              F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return report.select("doc_id", "n_runs", (-F.col("m.s")).alias("start"), F.col("m.length").alias("length"),
                         (-F.col("m.p")).alias("period"),
                         F.expr("1000 * m.length div -m.p").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
