"""Near-duplicate operators against brute force, on made-up rows."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import one_of_each_group
from scorebook.llm.components import components
from scorebook.llm.neardup import band_rows, missed, near_duplicates
from scorebook.llm.simhash import edited_likeness, fingerprints, within_radius
from scorebook.llm.superminhash import SLOTS, shingles, signature
from scorebook.llm.vectordup import near_vectors


def _groups(nodes, links):
    group = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def _texts(seed=1):
    """Near copies around the threshold, exact copies, repeated rows and odd texts."""
    rng, rows = random.Random(seed), []
    for _ in range(6):
        base = [f"w{rng.randrange(9999)}" for _ in range(rng.choice([3, 40, 200]))]
        for _ in range(12):
            words = list(base)
            for _ in range(rng.randrange(5)):
                words[rng.randrange(len(words))] = f"x{rng.randrange(9999)}"
            rows.append(" ".join(words))
    rows += [None, "", " \n\t", "one", "ONE", "É é", " ", "a " * 30_000, "a " * 29_000]
    return [(i * 7 % 101, t) for i, t in enumerate(rows)] + [(0, rows[0]), (None, rows[0]), (None, "alone")]


def test_near_duplicates_equal_brute_force(spark):
    rows = _texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"node": F.lit(1), "n_shingles": F.lit("x"), "component": F.lit(0)})
    sets = []
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append((doc_id, {tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))} if words else set()))
    named = [(i, s) for i, s in sets if i is not None]
    links = [(a, b) for a, s in named for b, t in named if s and t and 100 * len(s & t) >= 85 * len(s | t)]
    group = _groups({i for i, _ in named}, links)
    got = near_duplicates(docs).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got if r.doc_id is not None), key=key) == sorted(((i, len(s), group[i]) for i, s in named), key=key)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got if r.doc_id is not None)
    assert sorted((r.component_id is None, r.kept) for r in got if r.doc_id is None) == [(False, False), (True, True)]


def test_bands_suit_the_threshold(spark):
    assert all(missed(p, band_rows(p)) <= 1e-4 for p in (50, 70, 80, 85, 90))
    # Made-up texts at exactly 0.8 that agree in no five neighbouring slots of a band.
    words = [f"7965w{i}" for i in range(94)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:84] + [f"7965x{i}" for i in range(10)]))]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), percent=80).collect()
    assert [r.component_id for r in got] == [1, 1]


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
    rows = [(1, a), (1, b), (1, ""), (2, a), (0, b + " end"), (None, c), (None, c), (None, a), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", F.lit("x"))
    got = one_of_each_group(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in got.collect()), key=str) == sorted([(1, a), (0, b + " end"), (None, c), (1, ""), (3, None)], key=str)


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(0)
    errors = []
    for _ in range(40):
        a = rng.integers(0, 1 << 63, 300).astype(np.uint64)
        b = np.concatenate([a[:200], rng.integers(0, 1 << 63, 100).astype(np.uint64)])
        errors.append((signature(a) == signature(b)).mean() - 0.5)
    assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 1.2 * np.sqrt(0.25 / SLOTS)
    assert len(shingles(None)) == 0 and len(shingles("a b")) == 1


def test_components_of_long_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(60)] + [(500, i) for i in range(100, 400)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {n: c for n, c in got.items() if n != c} == {**{i: 0 for i in range(1, 61)}, **{i: 100 for i in [*range(101, 400), 500]}}


@pytest.mark.parametrize("rows", [[], "made up"])
def test_near_vectors_equal_brute_force(spark, rows):
    rng = np.random.default_rng(2)
    if rows:
        base = rng.normal(size=(5, 16))
        rows = [(i, i % 2, [float(x) for x in base[i % 5] + rng.normal(size=16) * 0.12]) for i in range(150)]
        rows += [(200 + i, 0, rows[0][2]) for i in range(20)]
        rows += [(300, 0, None), (301, 0, [0.0] * 16), (302, 0, [float("nan")] * 16), (303, 0, [None] + [1.0] * 15), (304, None, rows[0][2]), (305, 0, []), (306, 0, [1.0])]
    vectors = spark.createDataFrame(rows + rows[:3], "vec_id long, label int, embedding array<double>").withColumn("cell", F.lit("x"))
    links = []
    for i, k, v in rows[:170]:
        for j, m, w in rows[:170]:
            if i != j and k == m and np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98:
                links.append((i, j))
    group = _groups({r[0] for r in rows}, links)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(vectors).collect()}
    assert got == {i: (sum(a == i for a, _ in links), group[i], group[i] == i) for i, _, _ in rows}


def test_fingerprint_votes_equal_a_plain_count(spark):
    rows = [(0, None), (1, ""), (2, "one"), (3, "the cat sat, the cat ran."), (4, "The cat sat the cat ran"), (5, "word pair " * 3000 + "end")]
    texts = spark.createDataFrame(rows, "id long, text string")
    got = {r.id: r.fingerprint for r in fingerprints(texts, ["id"]).collect()}
    assert got[0] == got[1] == [0, 0] and got[3] == got[4]
    for i in (2, 3, 5):
        words = [w for w in re.split(r"[\s,.]+", rows[i][1].lower())]
        pairs = list(zip(words, words[1:] + [None]))
        hashed = spark.createDataFrame(pairs, "a string, b string").select("a", "b", *(F.xxhash64("a", "b", F.lit(k)) for k in range(2))).distinct().collect()
        by = {(r[0], r[1]): r[2:] for r in hashed}
        for half in range(2):
            votes, total = np.zeros(64, int), 0
            for a, b in pairs:
                w = min(15, len(a) + len(b or ""))
                votes += [w * (by[a, b][half] >> k & 1) for k in range(64)]
                total += w
            bits = sum(1 << k for k in range(64) if 2 * votes[k] > total)
            assert got[i][half] % (1 << 64) == bits


def test_edited_texts_follow_descending_ids(spark):
    rows = [(i, f"{i:04d} " * (i % 40)) for i in range(1200)] + [(None, "ü" * 9)]
    got = {r.doc_id: r for r in edited_likeness(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    import hashlib
    order = [rows[i][1] for i in range(1199, -1, -1)] + ["ü" * 9]
    for place, text in enumerate(order):
        after, n = order[(place + 1) % len(order)], len(text) // 3
        row = got[1199 - place if place < 1200 else None]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256((text[: len(text) - n] + after[:n]).encode()).hexdigest())


@pytest.mark.parametrize("ids", [[], [7], range(200), [None] * 3], ids=["none", "one", "few", "without ids"])
def test_edited_texts_of_small_tables(spark, ids):
    rows = [(i, f"made up text {n} " * 9) for n, i in enumerate(ids)]
    got = edited_likeness(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_chars) for r in got) == sorted((i or 0, len(t)) for i, t in rows)
    assert all(r.near_edited is not None and r.near_next is not None for r in got)


@pytest.mark.parametrize("first, kinds", [(0x4E00, 2000), (0x0E01, 46), (ord("a"), 26)], ids=["Han", "Thai", "Latin"])
def test_edited_texts_without_spaces_stay_alike(spark, first, kinds):
    rng = random.Random(4)
    # Made-up strings of random characters.
    rows = [(i, "".join(chr(first + rng.randrange(kinds)) for _ in range(600))) for i in range(20)]
    got = edited_likeness(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert np.mean([r.near_edited for r in got]) > 0.65 > 0.55 > np.mean([r.near_next for r in got])


def test_block_tables_find_all_within_the_radius(spark):
    rng = random.Random(3)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    base, values = rng.getrandbits(128), []
    for i in range(60):
        value = base
        for bit in rng.sample(range(128), rng.randrange(12)):
            value ^= 1 << bit
        values.append(value)
    table = spark.createDataFrame([(i, [signed(v % (1 << 64)), signed(v >> 64)]) for i, v in enumerate(values)], "id long, fingerprint array<long>")
    got = within_radius(table.where("id < 20"), table, 6).count()
    assert got == len({(a, b) for a in values[:20] for b in values if (a ^ b).bit_count() <= 6})
