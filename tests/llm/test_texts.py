"""Tokens, packing, archives, languages, quality and URL rules, on made-up rows."""

import gzip
import hashlib
import io
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scorebook.llm import language, quality
from scorebook.llm.packing import hilbert_keys, pack_documents
from scorebook.llm.pieces import MODEL, PieceModel, encode_pieces
from scorebook.llm.tokenfiles import Shard, read_token_files, write_token_files
from scorebook.llm.tokens import Encoder, vocabulary_path
from scorebook.llm.urlrules import SITE_RULES, judge_urls
from scorebook.llm.warc import read_archives, read_records, write_archives

TEXTS = [None, "", " \n ", "Hello, world.", "don't 's. s,, <|endoftext|>. x<|startoftext|>y", "ÀÉ ΑΣ İI ñandú, ß.", "漢字かな 12345 ½", "🙂👨‍👩‍👧\x1cfoo\x85bar", "long words " * 4000, "Hello, world."]
ROWS = [(i * 3 % 10, t) for i, t in enumerate(TEXTS)] + [(None, "no id"), (4, "repeated id")]


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string").withColumns({"ids": F.lit("x"), "place": F.lit(1), "start": F.lit(2)})


def _ids(text):
    return Tokenizer.from_file(vocabulary_path()).encode(text or "", add_special_tokens=False).ids + [1]


def test_word_by_word_ids_equal_those_of_the_whole_text():
    for text, ids in zip(TEXTS, Encoder(vocabulary_path()).encode(pa.array(TEXTS))):
        assert ids.tolist() == _ids(text)


def test_ids_of_odd_character_sequences():
    """Letters that change when lower-cased or joined with marks, next to punctuation and special tokens."""
    parts = ["a", "B", "É", "İ", "I", "H", "\u0331", "\u0307", "'s", "'S", " ", "\n", "\t", ",", "!", "=", "\u0338", "<|endoftext|>", "<|ENDOFTEXT|>", "1", "中", "ẞ", "Σ", "क़", "|", "_"]
    picks = np.random.default_rng(1).integers(0, len(parts), (3000, 12))
    texts = ["".join(parts[i] for i in row) for row in picks]
    library = Tokenizer.from_file(vocabulary_path()).encode_batch(texts, add_special_tokens=False)
    assert [ids.tolist() for ids in Encoder(vocabulary_path()).encode(pa.array(texts))] == [e.ids + [1] for e in library]


def test_token_files_round_trip(spark, docs, scratch):
    shards = write_token_files(docs, scratch, length=16)
    got = sorted(((r.start, r.doc_id, r.n_tokens, r.ids_crc32) for r in read_token_files(shards).collect()))
    assert [r[1] for r in got[1:]] == sorted(r[1] for r in got[1:]) and got[0][1] is None
    crc = lambda t: zlib.crc32(np.array(_ids(t), "<u4").tobytes())
    assert sorted((r[1] or -1, r[2], r[3]) for r in got) == sorted((i or -1, len(_ids(t)), crc(t)) for i, t in ROWS)
    assert [r[0] for r in got] == np.cumsum([0] + [r[2] for r in got])[:-1].tolist()
    for row in shards.collect():
        shard, read = Shard(row.path), []
        for i in range(-(-row.tokens // 16)):
            ids, mask = shard.sequence(i)
            assert len(ids) == len(mask) == 16 and not ids.flags.owndata
            read += ids[mask].tolist()
        assert read == [int(x) for _, parts in shard.documents() for p in parts for x in p]


def test_packing_places_every_id_once(spark, docs):
    rows = pack_documents(docs, length=64).collect()
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in by_sequence.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 64
    one = sorted((r.start, r.ids) for r in rows if r.doc_id == 9 and r.doc_tokens == len(_ids(TEXTS[3])))
    assert np.frombuffer(b"".join(bytes(x) for _, x in one), "<u2").tolist() == _ids(TEXTS[3])
    assert sum(r.length for r in rows) == sum(len(_ids(t)) for _, t in ROWS)


def test_hilbert_neighbours_touch():
    grid = np.array(np.meshgrid(*[np.arange(8)] * 3, indexing="ij")).reshape(3, -1).T
    keys = hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_pieces_equal_the_library(spark, docs):
    model = PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    for text in TEXTS:
        assert model.encode(text).tolist() == model.library.encode(text or "")
    assert all(r.decoded == (r.text or "") for r in encode_pieces(docs).collect())


def test_unigram_pieces_have_the_best_score():
    model = PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    model.unigram = True
    best = {0: 0.0}
    word = "▁thunderstorms"
    for end in range(1, len(word) + 1):
        best[end] = max(best[s] + model.scores[word[s:end]] for s in range(end) if word[s:end] in model.scores)
    assert sum(model.scores[p] for p in model.segment(word)) == best[len(word)]


def test_archives_round_trip(spark, scratch):
    big, large = "ü" * 700, "x" * 2_500_000
    pages = [(1, "http://a/1\r\nEvil: 1", big), (5, "u", big), (5, "u", big), (9, None, "short"), (10, "u", "short"), (11, "u", None), (12, "u", large), (None, "u", big)]
    archives = write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").withColumns({"stored": F.lit(1), "n": F.lit(2)}), scratch)
    chunks = read_archives(archives).collect()
    whole = sorted((r.page_id or -1, r.bytes, r.sha1, r.record_type, r.refers_to) for r in chunks if r.last)
    want = []
    for i, _, html in pages:
        raw = (html or "").encode()
        seen = html == big and i != 5
        want.append((i or -1, len(raw), hashlib.sha1(raw).hexdigest(), "revisit" if seen else "response", 5 if seen else None))
    assert whole == sorted(want)
    parts = sorted((r.chunk, bytes(r.data)) for r in chunks if r.page_id == 12)
    assert len(parts) == 3 and b"".join(p for _, p in parts).decode() == large
    for row in archives.collect():
        with gzip.open(row.path.removeprefix("file:")) as file:
            assert file.read(8) == b"WARC/1.1"


def test_archives_of_other_programs():
    """Records as crawlers write them, made up for the test."""
    def record(kind, body, *fields):
        head = ["WARC/1.0", f"WARC-Type: {kind}", "WARC-Record-ID: <urn:uuid:12345678-0000-4000-8000-000000000000>", *fields, f"Content-Length: {len(body)}", "", ""]
        return "\r\n".join(head).encode() + body + b"\r\n\r\n"

    http, digest = "Content-Type: application/http; msgtype=response", hashlib.sha1(b"page").hexdigest()
    source = io.BytesIO(
        record("warcinfo", b"software: made up\r\n\r\nmore") + record("request", b"GET / HTTP/1.1\r\n\r\n", "Content-Type: application/http; msgtype=request")
        + record("response", b"HTTP/1.1 200 OK\r\nServer: \xff\r\n\r\npage", http) + record("resource", b"a: b\r\n\r\npage", "Content-Type: text/plain")
        + record("revisit", b"", f"WARC-Payload-Digest: sha1:{digest}") + record("revisit", b"HTTP/1.1 200 OK\r\nContent-Length: 4\r\n\r\n", http))
    rows = [(r["page_id"], r["record_type"], r["data"], r["bytes"], r["sha1"]) for r in read_records(source)]
    assert rows == [(None, "response", b"page", 4, digest), (None, "resource", b"a: b\r\n\r\npage", 12, hashlib.sha1(b"a: b\r\n\r\npage").hexdigest()),
                    (None, "revisit", b"", None, digest), (None, "revisit", b"", 4, None)]


def test_languages_of_held_out_texts(spark):
    words = {"en": "the and with shall which were thing", "de": "der und mit soll welche waren ding", "fr": "le et avec doit quelle étaient chose"}
    rng = np.random.default_rng(0)
    text = lambda l: " ".join(rng.choice(words[l].split(), 30))
    model = language.train(spark.createDataFrame([(text(l), l) for l in words for _ in range(20)] + [(None, "en"), ("123", "xx"), ("text", None)], "text string, lang string"))
    tests = [(text(l).upper(), l) for l in words for _ in range(10)] + [(None, "und"), ("", "und"), ("12 !?", "und"), (text("de") * 9000, "de")]
    got = language.identify(spark.createDataFrame(tests, "text string, score string"), model).collect()
    assert sorted(r.lang_pred for r in got) == sorted(l for _, l in tests) and all(0 <= r.score <= 1 for r in got)
    nothing = language.train(spark.createDataFrame([], "text string, lang string"))
    assert nothing.predict("some text") == ("und", 0.0, True)


@pytest.mark.parametrize("n", [2, 3, 6, 7, 40])
def test_codewords_differ(n):
    code = language.codewords(n)
    assert len({tuple(row) for row in code}) == n and (np.abs(code.sum(axis=0)) < n).all()


def test_quality_of_held_out_texts(spark):
    rng = np.random.default_rng(1)
    good = lambda: " ".join(f"{''.join(rng.choice(list('abcdefgh'), 5))}" for _ in range(80)) + "."
    rows = [(i, good() if i % 3 else "spam!! " * 80, f"s{i % 2}" if i % 5 else None, None) for i in range(300)] + [(None, None, "rare", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").withColumn("quality", F.lit("x"))
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(150)] + [(None, 1), (3, None)], "doc_id long, quality int")
    got = quality.rate_quality(docs, quality.train(docs, labels)).collect()
    assert len(got) == len(rows) and all((r.quality >= 0.5) == (r.doc_id % 3 > 0) for r in got if r.doc_id is not None)
    assert quality.rate_quality(docs.limit(0), quality.train(docs, labels.limit(0))).count() == 0


def test_an_id_counts_once_in_training(spark, monkeypatch):
    fitted = []
    monkeypatch.setattr(quality, "fit", lambda x, y: fitted.append((len(x), sorted(y))) or (np.ones(quality.WIDTH), np.zeros(quality.WIDTH)))
    docs = spark.createDataFrame([(1, f"made up {i}") for i in range(500)] + [(2, "other"), (3, None)], "doc_id long, text string")
    quality.train(docs, spark.createDataFrame([(1, 1), (2, 0), (3, 0), (3, 1)], "doc_id long, quality int"))
    assert fitted == [(3, [0, 0.5, 1])]


def test_sparse_sections_lean_on_their_site(spark):
    weights = np.zeros(quality.WIDTH)
    weights[2] = 1.0  # made-up evidence: the number of characters in one word
    rows = [(i, "abc", "good", "a") for i in range(50)] + [(i, "", "bad", "a") for i in range(50)] + [(100, "a", "good", "b"), (101, "a", "bad", "b")]
    rated = quality.rate_quality(spark.createDataFrame(rows, "doc_id long, text string, source string, lang string"), weights)
    by = {r.doc_id: r.quality for r in rated.where("doc_id >= 100").collect()}
    assert by[100] > by[101]


def test_quality_equals_the_plain_formula(spark):
    """Each document is rated by its text and by the others of its site and section, never by itself."""
    weights = np.zeros(quality.WIDTH)
    weights[2], weights[0] = 0.5, -1.5  # made-up evidence: the number of characters in one word
    rng = np.random.default_rng(3)
    rows = [(i, "x" * int(rng.integers(0, 7) + (i % 4)), f"site{i % 4}", f"part{i % 3}") for i in range(200)] + [(200, "xxxxx", "alone", "part"), (201, "xx", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").withColumns({c: F.lit("x") for c in ("rate", "Quality", "seen", "n", "evidence")})
    rated = quality.rate_quality(docs, weights)
    assert rated.columns == ["doc_id", "text", "source", "lang", "rate", "seen", "n", "evidence", "quality"]
    got = {r.doc_id: r.quality for r in rated.collect()}

    evidence = {i: 0.5 * len(text) - 1.5 for i, text, _, _ in rows}
    p = {i: 1 / (1 + np.exp(-e)) for i, e in evidence.items()}
    overall = np.mean(list(p.values()))
    log_odds = lambda x: np.log(x / (1 - x))

    def groups(depth):
        found = {}
        for i, _, *place in rows:
            found.setdefault(tuple(place[:depth]), []).append(i)
        return found

    strengths = []
    for depth in (1, 2):
        noise, spread = [], []
        for key, ids in groups(depth).items():
            above = overall
            if depth == 2:
                site = groups(1)[key[:1]]
                above = (sum(p[i] for i in site) + strengths[0] * overall) / (len(site) + strengths[0])
            noise.append(above * (1 - above) / len(ids))
            spread.append((np.mean([p[i] for i in ids]) - above) ** 2)
        strengths.append(max(1.0, overall * (1 - overall) / max(np.mean(spread) - np.mean(noise), 1e-6) - 1))
    for i, _, *place in rows:
        rate = overall
        for depth, strength in enumerate(strengths, 1):
            others = [p[j] for j in groups(depth)[tuple(place[:depth])] if j != i]
            rate = (sum(others) + strength * rate) / (len(others) + strength)
        assert got[i] == pytest.approx(1 / (1 + np.exp(-(evidence[i] + log_odds(rate) - log_odds(overall)))))
    assert got[200] == pytest.approx(p[200]) and got[201] == pytest.approx(p[201])


def test_quality_tells_words_of_the_same_shape_apart(spark):
    rng = np.random.default_rng(5)
    text = lambda letters: " ".join("".join(rng.choice(list(letters), 5)) for _ in range(60))
    docs = spark.createDataFrame([(i, text("abcde" if i % 2 else "vwxyz"), "one", "en") for i in range(200)], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(120)], "doc_id long, quality int")
    assert all((r.quality > 0.5) == (r.doc_id % 2 == 1) for r in quality.rate_quality(docs, quality.train(docs, labels)).collect())


def test_many_languages_share_fewer_slots(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_COUNTS", 2 * language.SLOTS)
    words = {f"l{i}": "".join(chr(0x4E00 + 50 * i + j) for j in range(8)) for i in range(9)}
    model = language.train(spark.createDataFrame([(w * 5, l) for l, w in words.items()], "text string, lang string"))
    assert len(model.weights) * 9 <= language.MAX_COUNTS and [model.predict(w)[0] for w in words.values()] == list(words)


def test_url_rules_equal_a_search_through_all(spark):
    rng = np.random.default_rng(2)
    pick = lambda parts, n: [str(x) for x in rng.choice(parts, n)]
    host = lambda: ".".join(pick(["a", "b", "ab"], rng.integers(1, 4)))
    path = lambda: "".join(pick(["/", "a", "ab", "/b"], rng.integers(0, 5)))
    rules = {f"{host()}/{path()}": str(rng.choice(["allow", "block"])) for _ in range(60)}
    urls = [(f"http://{host()}/{path()}",) for _ in range(400)]
    for r in judge_urls(spark.createDataFrame(urls, "url string"), [(v, r) for r, v in rules.items()]).collect():
        fits = []
        for rule in rules:
            name, _, rest = rule.partition("/")
            if f".{r.host}".endswith(f".{name}") and r.path.startswith(f"/{rest}"):
                fits.append((name.count("."), len(rest), rule))
        assert r.rule == (max(fits)[2] if fits else None) and r.verdict == rules.get(r.rule, "allow")


def test_empty_tables_of_urls_and_texts(spark):
    assert judge_urls(spark.createDataFrame([], "url string"), SITE_RULES).count() == 0
    docs = spark.createDataFrame([], "text string, lang string")
    assert language.identify(docs, language.train(docs)).count() == 0


def test_longest_url_rule_wins(spark):
    urls = {"http://A.Example.NET/en/x?q#f": "example.net/en/", "http://example.net/en": "net/", "http://x.net": None, "https://a.org/fr/": "org/fr/", "http://notexample.com/de/1": None,
            "ftp://www.example.com/de/": "example.com/de/", "http://example.com/dex": None, "no scheme": None, None: None, "http://": None, "http://net/": "net/", "http://b.net:80/": None}
    got = judge_urls(spark.createDataFrame([(u, "x") for u in urls], "url string, host string"), SITE_RULES).collect()
    verdicts = {rule: verdict for verdict, rule in SITE_RULES}
    assert {r.url: (r.rule, r.verdict) for r in got} == {u: (rule, verdicts.get(rule, "allow")) for u, rule in urls.items()}
    assert got[0].host == "a.example.net" and got[0].path == "/en/x"
