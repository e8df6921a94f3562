"""The filter audit against a plain count of every order, on made-up texts."""

import re
from collections import Counter
from itertools import permutations
from random import Random

from scorebook.llm.filteraudit import audit_filters, text_facts

DOCS = "doc_id long, text string, lang string, n int, facts string"
LABELS = "doc_id long, quality int, toxic int, part string"


def _words(text):
    return re.findall("[^\x20\x09-\x0d]+", text)


def _plain(docs, labels):
    marks = {i: (q == 1, t == 1) for i, q, t, _ in labels}
    smallest = {}
    for i, text, *_ in docs:
        smallest[text or ""] = min(smallest.get(text or "", i), i)
    fails = []
    for i, text, lang, *_ in docs:
        text = text or ""
        words = _words(text)
        fails.append((lang or "", marks.get(i, (False, False)), {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text)),
            "E": i > smallest[text]}))
    rows, shapley = {}, Counter()
    for part in {p for p, _, _ in fails}:
        for order in map("".join, permutations("ABCDE")):
            left = [(m, f) for p, m, f in fails if p == part]
            gone = []
            for step, x in enumerate(order, 1):
                removed = [(m, f) for m, f in left if f[x]]
                left = [(m, f) for m, f in left if not f[x]]
                rows[part, order, step] = (
                    len(left), len(removed), sum(f[x] for _, f in gone),
                    sum(f[x] and sum(f.values()) == 1 for p, _, f in fails if p == part),
                    sum(m[0] for m, _ in removed), sum(m[1] for m, _ in removed))
                gone += removed
                shapley[part, x] += len(removed)
    return {(*k, *v, shapley[k[0], k[1][k[2] - 1]]) for k, v in rows.items()}


def _docs():
    rng = Random(5)
    def text():
        words = [rng.choice(["a", "The", "é", "x%d" % rng.randrange(300)]) for _ in range(rng.choice([0, 3, 150, 199, 200, 201, 400]))]
        return rng.choice([" ", "\n", "\t "]).join(words) + rng.choice(["", "", " #", "|", " THE CAPITALS" * 9])
    rows = [(i * 7 % 200, text(), rng.choice(["en", "fr", None])) for i in range(180)]
    rows += [(200 + i, rng.choice([rows[i][1], None, ""]), "en") for i in range(40)] + [(999, "word " * 60_000, "de")]
    return [(*r, i, "x") for i, r in enumerate(rows)]


def test_audit_equals_a_plain_count_of_every_order(spark):
    docs = _docs()
    labels = [(i, i % 3 % 2, i % 5 % 2, "x") for i in range(0, 230, 2)]
    got = audit_filters(spark.createDataFrame(docs, DOCS).repartition(5), spark.createDataFrame(labels, LABELS))
    assert {tuple(r) for r in got.collect()} == _plain(docs, labels)


def test_facts_of_single_texts(spark):
    texts = ["", None, " \t\n", "Éa b  b\rÀ", "A#", "漢字 ABC"]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)] + [(None, "no id", None)], "doc_id long, text string, part string")
    got = {r.doc_id: (r.n_words, r.n_distinct, r.n_chars, r.n_capitals, r.marked) for r in text_facts(docs).collect()}
    assert got == {0: (0, 0, 0, 0, False), 1: (0, 0, 0, 0, False), 2: (0, 0, 3, 0, False), 3: (4, 3, 9, 0, False),
                   4: (1, 1, 2, 1, True), 5: (2, 2, 6, 3, False), None: (2, 2, 5, 0, False)}


def test_empty_tables_and_missing_ids(spark):
    none = spark.createDataFrame([], LABELS)
    assert audit_filters(spark.createDataFrame([], DOCS), none).collect() == []
    rows = [(None, "same", "en", 1, "x"), (None, "same", "en", 1, "x"), (4, "same", "en", 1, "x")]
    first = audit_filters(spark.createDataFrame(rows, DOCS), none).where("filter_order = 'EABCD' and step = 1").collect()
    assert [(r.kept, r.removed) for r in first] == [(1, 2)]
