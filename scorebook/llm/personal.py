"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

1. One pattern for each kind finds every run of characters that could hold such data.
   A run that passes the checks of its kind, such as a card number's check digit, is a
   finding.
2. Runs that fail may still hold data, for example a phone number with a card number
   right after it.  Narrower patterns propose spans within them.
3. Boosted trees judge the proposals by format and context.  They learn from the runs
   themselves: those that passed against those that failed.  The threshold is the lowest
   one that is right often enough on runs kept aside.

Everything is SQL functions and Spark's own trees.  The patterns never look at a character
more than a few times, however long a text without blanks is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorebook.llm.staging import saved, table

PRECISION = 0.99
TREES = 12
CONTEXT = 12  # characters kept on either side

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


@dataclass(frozen=True)
class Kind:
    """How to find one kind of data: any run, what it must hold for that, and spans within a failed run."""

    name: str
    run: str
    sign: str
    within: str | None = None


# A run begins where the run of its first characters does, or where the last finding ended (\G):
# from any later place it would fail for the same reason.
KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    Kind("ip", r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".",
         r"(?<![0-9])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])"),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", "",
         r"(?<![0-9])[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4,7}(?![0-9])"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", "+",
         r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})(?:[ .-]?[0-9]{3,4}){2}(?![0-9])"),
)
NAMES = [k.name for k in KINDS]


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _passes(kind: Column, found: Column) -> Column:
    """Whether a match passes the checks of its kind."""
    digits = _digits(found)
    n = F.length(digits)
    return (F.when(kind == "ip", found.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"))
             .when(kind == "card", n.between(16, 19) & F.call_function("luhn_check", digits))
             .when(kind == "phone", n.between(8, 15)).otherwise(True))


def _with_matches(df: DataFrame, text: str, wanted: dict[str, tuple[str, Column]]) -> DataFrame:
    """``matches``: every match of the ``wanted`` patterns, ``{kind: (pattern, where to look for it)}``.

    Spark finds the texts of matches but not their places, so each comes with the length
    of what lies between it and the one before.  The steps are separate columns, for none
    to be evaluated again for each match.
    """
    df = df.withColumns({f"found_{k}": F.when(where, F.regexp_extract_all(text, F.lit(p), F.lit(0))) for k, (p, where) in wanted.items()})
    df = df.withColumns({f"rest_{k}": F.when(F.size(f"found_{k}") > 0, F.split(text, p, -1)) for k, (p, _) in wanted.items()})
    lists = []
    for kind in wanted:
        rest = F.col(f"rest_{kind}")
        zipped = F.arrays_zip(F.col(f"found_{kind}").alias("found"), rest.alias("before"), F.slice(rest, 2, F.greatest(F.size(rest), F.lit(1))).alias("after"))
        lists.append(F.coalesce(F.transform(F.slice(zipped, 1, F.greatest(F.size(f"found_{kind}"), F.lit(0))), lambda m, i: F.struct(
            F.lit(kind).alias("kind"), i.alias("i"), F.length(m["before"]).alias("gap"), m["found"].alias("found"),
            F.substring(m["before"], -CONTEXT, CONTEXT).alias("before"), F.substring(m["after"], 1, CONTEXT).alias("after"))), F.array()))
    return df.withColumn("matches", F.concat(*lists)).drop(*[f"{c}_{k}" for k in wanted for c in ("found", "rest")])


def _placed(matches: DataFrame, *keys: str) -> DataFrame:
    """``start`` of each match in its text, which ``keys`` tell apart."""
    so_far = Window.partitionBy(*keys, "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.sum(F.col("gap") + F.length("found")).over(so_far) - F.length("found")
    return matches.withColumn("start", start).drop("i", "gap")


def _features() -> Column:
    """Format and context of a match, as the trees see it."""
    found, digits = F.col("found"), _digits(F.col("found"))
    signs = F.regexp_replace("found", "[A-Za-z0-9]", "")
    tests = [*[F.col("kind") == k for k in NAMES], F.call_function("luhn_check", digits), found.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
             found.startswith("+"), F.col("before").rlike("[A-Za-z]$"), F.col("after").rlike("^[A-Za-z]")]
    counts = [F.length("found"), F.length(digits), F.length(signs), F.size(F.array_distinct(F.split(signs, "")))]
    return F.array(*[F.coalesce(t, F.lit(False)).cast("double") for t in tests], *[c.cast("double") for c in counts])


@dataclass
class Judge:
    """Boosted trees, and the probability from which their verdict counts."""

    trees: GBTClassificationModel
    threshold: float

    def chance(self, candidates: DataFrame) -> DataFrame:
        """``candidates`` with ``score``, the chance to be personal data."""
        return self.scored(candidates.withColumn("features", array_to_vector(_features())))

    def scored(self, seen: DataFrame) -> DataFrame:
        """The same for rows that come with their ``features``."""
        seen = self.trees.transform(seen)
        return seen.withColumn("score", vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")


def _tallied(runs: DataFrame) -> DataFrame:
    """How many ``runs`` look alike to the trees, had the same outcome and are on the same side of the split.

    The trees see format and context only, so these are few, however many runs there are.
    """
    aside = F.pmod(F.xxhash64("found", "before", "after"), F.lit(4)) == 0
    alike = runs.select(_features().alias("seen"), F.col("passed").cast("double").alias("label"), aside.alias("aside"))
    return alike.groupBy("seen", "label", "aside").agg(F.count(F.lit(1)).cast("double").alias("times"))


def train(runs: DataFrame) -> Judge | None:
    """Learn from all ``runs``, but for a quarter of them, which is kept aside for the threshold.

    None if all runs passed or all failed, or if no threshold is right often enough.
    """
    tallied = saved(_tallied(runs), "runs").withColumn("features", array_to_vector("seen"))
    learned = tallied.where("not aside")
    if learned.select("label").distinct().count() < 2:
        return None
    # Both outcomes weigh the same, or the trees would call everything what most runs are.
    passed, failed = (F.lit(learned.where(F.col("label") == outcome).agg(F.sum("times")).first()[0]) for outcome in (1, 0))
    weighted = learned.withColumn("weight", F.col("times") / F.when(F.col("label") == 1, passed).otherwise(failed))
    judge = Judge(GBTClassifier(maxIter=TREES, maxDepth=4, seed=1, weightCol="weight").fit(weighted), 1.0)
    steps = F.explode(F.array(*[F.lit(t / 20) for t in range(10, 20)])).alias("threshold")
    right = (judge.scored(tallied.where("aside")).select("score", "label", "times", steps).where("score >= threshold")
             .groupBy("threshold").agg((F.sum(F.col("label") * F.col("times")) / F.sum("times")).alias("precision")))
    judge.threshold = right.where(F.col("precision") >= PRECISION).agg(F.min("threshold")).first()[0]
    return judge if judge.threshold is not None else None


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id`` and ``spans``, an array of ``kind``, ``start``, ``end`` (in characters, the
    end not included) and ``base``, in the order of ``KINDS`` and then of ``start``.  ``base`` spans
    passed the checks of their kind; the others were found by the trees in runs that
    failed.  These pass the same checks, and neither meet a base span nor begin inside
    another added one.

    A text that is NULL or empty has no spans.  Rows that repeat or lack a ``doc_id`` are
    judged on their own.  Other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    looked = _with_matches(texts, "text", {k.name: (k.run, F.contains("text", F.lit(k.sign))) for k in KINDS})
    rows = saved(looked.select(F.monotonically_increasing_id().alias("row"), "doc_id", "matches"), "matches")
    runs = saved(_placed(rows.select("row", F.inline("matches")), "row")
                 .withColumn("passed", _passes(F.col("kind"), F.col("found"))), "placed")

    end = (F.col("start") + F.length("found")).alias("end")
    spans = runs.where("passed").select("row", "kind", "start", end, F.lit(True).alias("base"))
    judge = train(runs)
    if judge is not None:
        failed = runs.where("not passed").select("row", F.col("kind").alias("of"), F.col("start").alias("at"), F.col("found").alias("run"),
                                                 F.col("before").alias("ahead"), F.col("after").alias("behind"))
        inner = _with_matches(failed, "run", {k.name: (k.within, F.col("of") == k.name) for k in KINDS if k.within})
        proposed = (_placed(inner.select("row", "at", "ahead", "behind", F.inline("matches")), "row", "at")
                    .where(_passes(F.col("kind"), F.col("found")))
                    .withColumns({"start": F.col("at") + F.col("start"), "before": F.concat("ahead", "before"), "after": F.concat("after", "behind")}))
        added = judge.chance(proposed).where(F.col("score") >= judge.threshold).select("row", "kind", "start", end, F.lit(False).alias("base"))
        spans = _apart(spans.union(added))

    order = F.array_position(F.array(*map(F.lit, NAMES)), F.col("kind"))
    listed = spans.groupBy("row").agg(F.sort_array(F.collect_list(F.struct(order.alias("order"), "start", "end", "kind", "base"))).alias("spans"))
    plain = F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["base"].alias("base")))
    return rows.select("row", "doc_id").join(listed.select("row", plain.alias("spans")), "row", "left").select(
        "doc_id", F.coalesce("spans", F.array()).alias("spans"))


def _apart(spans: DataFrame) -> DataFrame:
    """All base spans, and the added ones that meet none of them and begin in no other added one."""
    by_start = Window.partitionBy("row").orderBy("start", "end", "kind", "base")
    earlier, later = by_start.rowsBetween(Window.unboundedPreceding, -1), by_start.rowsBetween(1, Window.unboundedFollowing)
    meets = (F.max("end").over(earlier) > F.col("start")) | (F.min(F.when(F.col("base"), F.col("start"))).over(later) < F.col("end"))
    return spans.withColumn("meets", meets).where(F.col("base") | ~F.coalesce("meets", F.lit(False))).drop("meets")


def corpus_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of all documents: base spans counted by kind and hashed, and every span as text.

    A span reads ``kind:start:end``; ``n_added`` counts those that the trees found.
    """
    found = personal_data(table(spark, root, "documents"))
    base = F.filter("spans", lambda s: s["base"])

    def text(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, NAMES), F.sha2(text(base), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"),
                        (F.size("spans") - F.size(base)).cast("long").alias("n_added"))
