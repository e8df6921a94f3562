"""Personal data against plain patterns.  All names, addresses and numbers here are made up for the tests."""

import hashlib
import re
from random import Random

from pyspark.sql import functions as F

from scorebook.llm.personal import corpus_personal_data, personal_data, train

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _passes(kind, found):
    digits = re.sub("[^0-9]", "", found)
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in found.split(".")),
            "card": 16 <= len(digits) <= 19 and _luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]


def plain(text):
    return [(kind, m.start(), m.end()) for kind, pattern in PATTERNS.items()
            for m in re.finditer(pattern, text or "") if _passes(kind, m[0])]


def card(rng):
    digits = "4" + "".join(str(rng.randrange(10)) for _ in range(14))
    return next(digits + c for c in "0123456789" if _luhn(digits + c))


def _texts():
    rng = Random(2)
    def part():
        n = lambda a, b: rng.randrange(a, b)
        return rng.choice([
            "word", "🙂é", ",", "a.b@", "@", f"joe.{n(1, 99)}@mail{n(1, 9)}.example.com", "x@y.z%q@w.example.org", "a@b..c", f"{n(1, 300)}.{n(0, 300)}.{n(0, 300)}.{n(1, 300)}",
            "1.2.3.4.5.6.7.8", "0001.02.3.255", f"+1 ({n(200, 999)}) 555-{n(1000, 9999)}", card(rng), "-".join(re.findall("....", card(rng))), str(n(10**15, 10**16)),
            "+", "+12", "+1 2", str(n(0, 99)), "555-1234", "deadbeef12 34"])
    texts = ["".join(part() + rng.choice(["", " ", " ", "  ", "\n", "."]) for _ in range(rng.randrange(30))) for _ in range(600)]
    return [None, "", *texts]


def test_base_spans_equal_plain_patterns(spark):
    rows = [(i, t, "x", 1) for i, t in enumerate(_texts())]
    docs = spark.createDataFrame(rows + [(None, "a@b.example", "x", 1), (5, "+4912345678", "x", 1)], "doc_id long, text string, kind string, start int")
    found = [(r.doc_id, r.spans) for r in personal_data(docs.repartition(5)).collect()]
    assert len(found) == len(rows) + 2
    got = sorted((i or -1, [(s.kind, s.start, s.end) for s in spans if s.base]) for i, spans in found)
    assert got == sorted([(i or -1, plain(t)) for i, t, *_ in rows] + [(-1, [("email", 0, 11)]), (5, [("phone", 0, 11)])])
    for i, spans in found:
        for s in spans:
            assert s.base or not any(o.base and s.start < o.end and o.start < s.end for o in spans)


def test_numbers_side_by_side_are_found(spark):
    rng = Random(4)
    texts = [f"call +1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)} or pay {card(rng)} to the {rng.randrange(10, 10**rng.randrange(2, 17))}." for _ in range(400)]
    phone, number = "+1 (269) 555-3296", card(rng)
    texts.append(f"of {phone} {number} the")
    spans = personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).where("doc_id = 400").first().spans
    assert [(s.kind, texts[400][s.start:s.end], s.base) for s in spans] == [("card", number, False), ("phone", phone, False)]


def test_rare_failures_among_many_runs_count(spark):
    # Of the runs that look like phone numbers one in eleven failed, which is too many for a verdict by looks.
    n = F.col("id")
    runs = spark.range(211_000).select(
        F.when(n < 11_000, "phone").otherwise("card").alias("kind"), (n < 10_000).alias("passed"), F.lit("").alias("before"), F.lit("").alias("after"),
        F.when(n < 11_000, F.concat(F.lit("+"), (n + 49_000_000_000).cast("string"))).otherwise((n % 90 + 10).cast("string")).alias("found"))
    assert train(runs) is None
    assert train(runs.where("passed or kind = 'card'")) is not None


def test_very_long_runs_and_empty_tables(spark):
    long = ["a" * 300_000, "1" * 300_000, "a@" + "b." * 100_000 + "c", "+1" + " " * 300_000, "1 " * 150_000, "1.2.3." * 50_000]
    got = personal_data(spark.createDataFrame(list(enumerate(long)), "doc_id long, text string")).collect()
    assert {r.doc_id: sum(s.base for s in r.spans) for r in got} == {i: len(plain(t)) if i in (2, 5) else 0 for i, t in enumerate(long)}
    assert personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_counts_and_hash_of_a_corpus(spark, scratch):
    rows = list(enumerate([None, "x", *_texts()[:80]]))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone, r.base_sha256) for r in corpus_personal_data(spark, scratch).collect()}
    for i, text in rows:
        spans = plain(text)
        digest = hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()
        assert got[i] == (*[sum(k == kind for k, *_ in spans) for kind in PATTERNS], digest)
