"""SimHash groups against brute force over all pairs of small document sets."""

from __future__ import annotations

import random

import xxhash

from crmworks.llm import simhash
from crmworks.llm.components import connected_components


def _fingerprint(text, run=3):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + run]) for i in range(max(1, len(words) - run + 1))]
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _groups(nodes, linked):
    """Smallest reachable node of each, by repeated relaxation."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and least[a] > least[b]:
                    least[a], changed = least[b], True
    return least


def test_groups_match_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(40)]
    texts = [None, "", " \t\n", "one", "one TWO", "One two", "É é é É", "a b c " * 5000]
    for _ in range(12):
        base = rng.choices(words, k=400)
        texts.append(" ".join(base))
        for _ in range(4):
            copy = list(base)
            for _ in range(rng.randrange(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append("  ".join(copy).upper())
    rows = [(i + 3, t, "x", 1) for i, t in enumerate(texts)]
    marks = {i: _fingerprint(t) for i, t, *_ in rows}
    want = _groups(list(marks), lambda a, b: (marks[a] ^ marks[b]).bit_count() <= 3)
    docs = spark.createDataFrame(rows + rows[:2], "doc_id long, text string, component_id string, row int")
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(rows) + 2
    assert {r.doc_id: r.simhash % (1 << 64) for r in got} == marks
    assert {r.doc_id: r.component_id for r in got} == want
    assert len(set(want.values())) < len(want) - 10
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))
    assert simhash.near_duplicates(docs.limit(0)).collect() == []


def test_close_pairs_match_brute_force(spark):
    rng = random.Random(8)
    marks = {0, 1, 7, -1, -8, 1 << 62, -(1 << 63)}
    for _ in range(25):
        value = rng.getrandbits(64)
        for _ in range(6):
            near = value
            for _ in range(rng.randrange(0, 5)):
                near ^= 1 << rng.randrange(64)
            marks.add(near - (1 << 64) if near >> 63 else near)
    table = spark.createDataFrame([(m,) for m in marks], "simhash long")
    for bits in (0, 1, 2, 3, 4, 6):
        want = {(a, b) for a in marks for b in marks if a < b and ((a ^ b) % (1 << 64)).bit_count() <= bits}
        assert {tuple(r) for r in simhash.close_pairs(table, bits).collect()} == want


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(60)] + [(200, i) for i in range(100, 140)] + [(5, 5), (None, 3), (61, 60), (60, 61)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a int, b int")).collect()}
    assert got == {**{i: 0 for i in range(62)}, **{i: 100 for i in [*range(100, 140), 200]}}
    assert connected_components(spark.createDataFrame([], "a int, b int")).collect() == []


def test_crowds_are_linked_without_all_pairs(spark):
    rng = random.Random(12)
    marks = set()
    for centre in (rng.getrandbits(64), -1 % (1 << 64), 0):
        for _ in range(150):
            near = centre
            for _ in range(rng.randrange(0, 7)):
                near ^= 1 << rng.choice([rng.randrange(64), rng.randrange(40, 64)])
            marks.add(near - (1 << 64) if near >> 63 else near)
    table = spark.createDataFrame([(m,) for m in marks], "simhash long")
    for bits in (2, 3, 4):
        want = _groups(sorted(marks), lambda a, b: ((a ^ b) % (1 << 64)).bit_count() <= bits)
        links = simhash.close_links(table, bits, crowd=5).persist()
        assert all(((r.a ^ r.b) % (1 << 64)).bit_count() <= bits for r in links.collect())
        got = {r.node: r.root for r in connected_components(links).collect()}
        assert {m: got.get(m, m) for m in marks} == want
