"""Near-duplicate groups against comparing all pairs. All texts are made up for the tests."""

import random

import numpy as np
import pytest

from blockframe.llm import minhash


def _components(rows, k, percent):
    sets = []
    for i, text in rows:
        w = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
        sets.append((i, {tuple(w[j:j + k]) for j in range(len(w) - k + 1)} if len(w) >= k else {tuple(w)} if w else set()))
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            x, y = sets[a][1], sets[b][1]
            if x and 100 * len(x & y) >= percent * len(x | y) and group[a] != group[b]:
                old = group[b]
                group = [group[a] if g == old else g for g in group]
    least = {}
    for (i, _), g in zip(sets, group):
        least[g] = min(i, least.get(g, i))
    return sorted((i, len(s), least[g]) for (i, s), g in zip(sets, group))


def _corpus(rng, originals, copies, words):
    rows = []
    for o in range(originals):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.randrange(*words))]
        rows.append(" ".join(base))
        for _ in range(rng.randrange(copies)):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(copy) // 25)):
                copy[rng.randrange(len(copy))] = f"v{rng.randrange(3000)}"
            rows.append(" ".join(copy).upper() if rng.random() < .2 else "  ".join(copy))
    rng.shuffle(rows)
    return list(enumerate(rows))


# small limits make nodes branch, and with few levels also cut them into slices
@pytest.mark.parametrize("limits", [{}, {"most_rows": 12}, {"most_rows": 40, "levels": 1}])
def test_groups_equal_all_pairs(spark, documents, limits):
    rng = random.Random(8)
    rows = _corpus(rng, 60, 6, (4, 120)) + [(10_000 + i, t) for i, t in _corpus(rng, 1, 120, (150, 151))]
    rows += [(20_000 + i, t) for i, t in enumerate([None, "", " \n", "one", "One", "one two", "x " * 50_000, "x x x", "a b c"])]
    got = minhash.near_duplicates(documents([(i, t, "s") for i, t in rows]), 3, 85, **limits).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == _components(rows, 3, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_repeated_and_null_ids(spark, documents):
    text = "seven small boats on the river at night"
    rows = [(3, text, "s"), (3, text, "s"), (None, text, "s"), (9, "other words stand here alone", "s"), (None, "nobody owns this text", "s")]
    got = sorted(map(str, minhash.near_duplicates(documents(rows).selectExpr("*", "1 as row", "2 as key")).select(
        "doc_id", "component_id", "kept").collect()))
    assert got == sorted(map(str, [r for r in spark.createDataFrame(
        [(3, 3, True), (3, 3, True), (None, 3, False), (9, 9, True), (None, None, True)],
        "doc_id long, component_id long, kept boolean").collect()]))
    assert minhash.near_duplicates(documents([])).count() == 0


@pytest.mark.parametrize("limits", [{"trees": 1}, {"trees": 1, "most_rows": 4, "levels": 0}])
def test_links_that_trees_miss_are_found(spark, documents, limits):
    rng = random.Random(5)
    rows = []
    for _ in range(150):  # pairs at the limit: 92 shingles in common of 108
        words = [f"w{rng.randrange(10**6)}" for _ in range(102)]
        rows += [" ".join(words), " ".join([*words[:-8], *(f"v{rng.randrange(10**6)}" for _ in range(8))])]
    rows = list(enumerate(rows))
    got = minhash.near_duplicates(documents([(i, t, "s") for i, t in rows]), 3, 85, **limits).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == _components(rows, 3, 85)
    assert sum(r.kept for r in got) == 150


def test_parity_codes_never_overstate_a_difference():
    rng = np.random.default_rng(3)
    for size, more, other in [(0, 1, 0), (1, 0, 0), (300, 0, 0), (300, 40, 30), (250, 20, 3), (1000, 300, 30), (40, 4000, 1)]:
        common, a, b = (rng.integers(0, 2**63, n, dtype=np.uint64) for n in (size, more, other))
        found = minhash.least_difference(minhash.parity(np.append(common, a)), minhash.parity(np.append(common, b)))
        assert found <= more + other
        assert found >= 0.8 * (more + other) or more > size


def test_sets_that_differ_a_little_too_much_are_not_brought_together(spark, documents):
    rng = random.Random(6)
    rows = []
    for changed in [12] * 40 + [8]:  # 300 words; each change leaves out three shingles, so 36 of 298 are too many
        words = [f"w{rng.randrange(10**6)}" for _ in range(300)]
        other = [f"v{i}" if i % 20 == 10 and i // 20 < changed else w for i, w in enumerate(words)]
        rows += [" ".join(words), " ".join(other)]
    rows = minhash.described(documents([(i, t, "s") for i, t in enumerate(rows)]), 3)
    placed = rows.selectExpr("row", "row as component")
    none = spark.createDataFrame([], "group bigint, row bigint")
    near = minhash.between_groups(rows, placed, none, 3, 85).join(rows, "row").select("doc_id").collect()
    assert sorted(r.doc_id for r in near) == [80, 81]


def test_groups_are_completed_one_after_the_other():
    """A group that is complete takes no part in later comparisons, so its links come in one run."""
    rng = np.random.default_rng(5)
    chains = [[np.arange(100 * c + s, 100 * c + s + 40, dtype=np.uint64) for s in range(0, 20, 2)] for c in range(4)]
    sets = [s for chain in chains for s in chain] + [np.arange(5000, 5001, dtype=np.uint64), np.arange(40, dtype=np.uint64)]
    sets = [sets[i] for i in rng.permutation(len(sets))]

    def merged(pairs):
        label = list(range(len(sets)))
        for i, j in pairs:
            label = [label[i] if x == label[j] else x for x in label]
        return [label.index(x) for x in label]

    near = [(i, j) for i in range(len(sets)) for j in range(i) if 100 * len(np.intersect1d(sets[i], sets[j])) >= 85 * len(np.union1d(sets[i], sets[j]))]
    links = minhash.confirm(sets, 85)
    groups = merged(near)
    assert merged(links) == groups and len(links) == len(sets) - len(set(groups))
    order = [groups[i] for i, _ in links]
    assert order == sorted(order) and len(set(order)) == 4
    assert minhash.confirm(sets[:1], 85) == []
