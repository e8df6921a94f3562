"""Phrases against a plain count, on made-up texts."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from scorebook.llm.collocations import BLOCK, collocations, count_tiles


def plain(rows, least, longest, best):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                counts.update((lang or "und", tuple(words[i:i + k])) for i in range(len(words) - k + 1))
    frequent = {p: a for p, a in counts.items() if len(p[1]) > 1 and a >= least}
    inside = {(lang, w[i:j]) for (lang, w), f in frequent.items() for i in range(len(w)) for j in range(i + 2, len(w) + 1)
              if j - i < len(w) and f >= counts[lang, w[i:j]]}
    out = []
    for lang in total:
        scored = []
        for (own, w), a in frequent.items():
            if own == lang and (own, w) not in inside:
                score, k = min((1000 * a * total[lang] // (counts[lang, w[:k]] * counts[lang, w[k:]]), k) for k in range(1, len(w)))
                scored.append((-score, -a, " ".join(w).encode(), counts[lang, w[:k]], counts[lang, w[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


def made_up_rows():
    rng = Random(3)
    parts = ["new york city", "New York", "of the", "a a a a", "é É x", "ice\tcream", "end. start", "z\n", "one two three four five six", "w%d", "!"]
    rows = [(rng.choice(["en", "fr", None, "und"]), " ".join(rng.choice(parts).replace("%d", str(rng.randrange(40))) for _ in range(rng.randrange(60))))
            for _ in range(300)]
    return rows + [("en", None), ("en", ""), ("xx", " ,. "), ("en", "long " * 5000)] + rows[:20]


@pytest.mark.parametrize("block", [200, BLOCK])
def test_phrases_equal_a_plain_count(spark, block):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, i, "x", 1) for i, r in enumerate(rows)], "lang string, text string, doc_id long, word string, n int")
    got = collocations(docs.repartition(5), least=12, longest=5, best=30, block=block)
    assert sorted(map(tuple, got.collect())) == plain(rows, 12, 5, 30)


def test_no_documents_no_phrases(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations(docs).collect() == []
    assert collocations(spark.createDataFrame([(None, None), ("en", "a b")], "lang string, text string")).collect() == []


def test_tiles_count_like_a_plain_count():
    rng = np.random.default_rng(1)
    a, b = (np.minimum(rng.zipf(1.3, 600_000) - 1, 20_000) for _ in range(2))
    x, y, n, which = count_tiles(a, b)
    assert Counter(zip(a.tolist(), b.tolist())) == dict(zip(zip(x.tolist(), y.tolist()), n.tolist()))
    assert (x[which] == a).all() and (y[which] == b).all()
