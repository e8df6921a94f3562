"""Allow and block rules for URLs, kept in one trie of host labels and path segments.

A rule such as ``example.com/de/`` fits the host ``example.com`` and its subdomains
when the URL's path starts with ``/de/``.  The trie is keyed by host labels from the
right and then by path segments, so a look-up walks the URL once, whatever the
number of rules.  The longest rule that fits decides: the most host labels, then the
longest path.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm.staging import table

MAX_RULES = 1_000_000  # what may be sent to every executor: a few hundred MB
SITE_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty without a ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.translate(_LOWER), slash + path


def build_trie(rules: Iterable[tuple[str, str]]) -> dict:
    """Trie of ``(verdict, host/path)`` rules; of two verdicts for one rule, block holds.

    A node maps host labels, then path segments, to nodes.  Under ``None`` it keeps
    the last, partial segment of each rule that ends there, with the rule and its
    verdict, and under ``"sizes"`` how long these segments are.
    """
    trie: dict = {}
    for verdict, rule in rules:
        if verdict not in ("allow", "block"):
            raise ValueError(f"a rule allows or blocks; {rule!r} says {verdict!r}")
        host, slash, path = rule.partition("/")
        *segments, last = (slash + path).split("/")
        node = trie
        for label in reversed(host.translate(_LOWER).split(".") if host else []):
            node = node.setdefault(("host", label), {})
        for segment in segments:
            node = node.setdefault(("path", segment), {})
        ends = node.setdefault(None, {})
        node.setdefault("sizes", set()).add(len(last))
        if ends.get(last, ("", ""))[1] != "block":
            ends[last] = (rule, verdict)
    return trie


def longest_rule(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """The rule that decides for this host and path, with its verdict."""
    best, node, segments = None, trie, path.split("/")
    labels = iter(reversed(host.split(".")))
    while node is not None:
        here, inner = None, node
        for segment in segments:
            fits = [size for size in inner.get("sizes", ()) if segment[:size] in inner[None]]
            if fits:
                here = inner[None][segment[:max(fits)]]
            inner = inner.get(("path", segment))
            if inner is None:
                break
        best = here or best
        node = node.get(("host", next(labels, None)))
    return best


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` for its column ``url``.

    ``rule`` is NULL and ``verdict`` is ``default`` where no rule fits, as for a NULL or
    malformed URL.  Columns of these names that ``pages`` already has are replaced.
    More than ``MAX_RULES`` rules are refused, since every executor holds the trie.
    """
    rules = list(rules)
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MAX_RULES} fit on every executor")
    shared = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf("host string, path string, rule string, verdict string")
    def judged(urls: pd.Series) -> pd.DataFrame:
        rows = []
        for host, path in map(split_url, urls):
            rows.append((host, path, *(longest_rule(shared.value, host, path) or (None, default))))
        return pd.DataFrame(rows, columns=["host", "path", "rule", "verdict"])

    fields = ("host", "path", "rule", "verdict")
    out = pages.withColumn("_judged", judged(F.col(url).cast("string")))
    return out.withColumns({f: F.col("_judged")[f] for f in fields}).drop("_judged")


def site_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's URL judged by the site rules."""
    return judge_urls(table(spark, root, "pages").select("page_id", "url"), SITE_RULES).drop("url")
