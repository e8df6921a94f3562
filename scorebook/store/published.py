"""Publishing documents into a keyed, year-partitioned store.

A *slice* is one ``(container, data_type)`` pair, stored as a Parquet table at
``{target}/{container}/{data_type}`` partitioned by ``year``.  A stored
document is identified by ``(year, id)`` and is held once.

Publishing a DataFrame into a slice:

1. Reduce the incoming rows to one per ``(year, id)``: the row that sorts
   last by ``ingested_at`` (when present) and then by every other column.
   Keys held by several *different* rows are counted and reported; nothing
   is dropped silently.  Rows with a NULL ``year`` or ``id`` are rejected.
2. Into an empty slice, write every row in one job that counts as it goes
   and fails before committing on a NULL key.
3. Otherwise leave out the years whose rows are those of their last publish, told by
   sums of row hashes, if their stored files are still the same.  Bring incoming and
   stored rows of the others together by key, once.  A key that is not stored is *new*; a stored key whose
   row differs in any incoming column is *changed*.  The comparison is null-safe,
   so a change to or from NULL counts; a column the store lacks counts as NULL
   there, and columns only the store has are ignored.  What each of these years
   would hold then goes to a hidden folder of the slice, before any stored
   document is touched.
4. If nothing is new or changed, stop: a rerun on unchanged input leaves every
   stored file as it was.  Otherwise put the years that hold changes in place with
   dynamic partition overwrite.  A publish that finds such a folder complete but
   not put in place finishes that first, so a stop at any point loses no stored
   row.  Other years keep their files.

A slice records its schema, and every file is read with it: years written
before a column became wider, or while dates were day numbers, stay readable.
A column whose type cannot be widened is refused before anything is written.

The store assumes one writer per slice at a time.
"""

from __future__ import annotations

import hashlib
import json
import logging
import uuid
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorebook.operators.dedup import dealt, enough_tasks, last_per_key, row_hash
from scorebook.store.workspace import (
    folders, fresh_dir, has_files, make_dirs, read_text, remove_own, write_text)

log = logging.getLogger(__name__)

KEY = ("year", "id")

# Name of the optional partition level below ``year`` (see ``publish``).
PART = "part_of_year_in_store"

# Columns that a merge adds to the documents.
ADDED = ("change_kind", "colliding")

# Partitions that one task writes at the same time before it sorts rows by them.
OPEN_FILES = 64

# Files and folders of a slice that hold no documents.
SCHEMA = "_document_schema.json"
MERGED = "_merged-"
RECEIPTS = "_published_years.json"


@dataclass(frozen=True)
class PublishReport:
    """What one publish did to one slice."""

    container: str
    data_type: str
    rows_new: int = 0
    rows_changed: int = 0
    years_rewritten: int = 0
    colliding_keys: int = 0
    partitions_rewritten: int = 0
    # Per year with new or changed rows: (new, changed).
    by_year: dict[int, tuple[int, int]] = field(default_factory=dict)

    @property
    def rows_written(self) -> int:
        return self.rows_new + self.rows_changed

    def as_dict(self) -> dict:
        return asdict(self)


def _q(c: str):
    return F.col(f"`{c}`")


def slice_path(target: str, container: str, data_type: str) -> str:
    return f"{target.rstrip('/')}/{container}/{data_type}"


def ensure_slice(spark: SparkSession, target: str, container: str, data_type: str) -> str:
    """Create the slice's folder (and the container's) if missing."""
    path = slice_path(target, container, data_type)
    make_dirs(spark, path)
    return path


def decode_epoch_day(df: DataFrame, column: str = "date") -> DataFrame:
    """Turn a column of day numbers since 1970-01-01 back into dates.

    A column that already holds dates is left as it is.
    """
    if column not in df.columns:
        return df
    dtype = df.schema[column].dataType
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return df.withColumn(column, F.date_from_unix_date(_q(column).cast("int")))
    return df


def read_slice(spark: SparkSession, target: str, container: str, data_type: str,
               keep_part: bool = False) -> DataFrame | None:
    """The stored slice, schemas merged across years, or None if nothing is stored.

    Stored day numbers in ``date`` are turned back into dates.  The storage
    level below ``year``, if the slice has one, is not a document column and
    is dropped unless ``keep_part``.
    """
    path = slice_path(target, container, data_type)
    if not has_files(spark, path):
        return None
    recorded = read_text(spark, f"{path}/{SCHEMA}")
    reader = (spark.read.schema(T.StructType.fromJson(json.loads(recorded))) if recorded
              else spark.read.option("mergeSchema", "true"))
    df = decode_epoch_day(reader.parquet(path))
    return df if keep_part or PART not in df.columns else df.drop(PART)


def read_slice_or_empty(spark: SparkSession, target: str, container: str, data_type: str,
                        schema: T.StructType) -> DataFrame:
    """The stored slice in ``schema``'s column order; empty if none is stored."""
    df = read_slice(spark, target, container, data_type)
    if df is None:
        return spark.createDataFrame([], schema)
    present = set(df.columns)
    return df.select(*[
        _q(f.name) if f.name in present else F.lit(None).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def one_per_key(df: DataFrame, lead=("ingested_at",), keys=KEY, in_order: bool = False,
                tasks: int | None = None) -> DataFrame:
    """One row per stored key plus ``colliding``, true when the key's rows differ.

    The survivor sorts last by ``lead`` then by the other columns in output
    order, NULL lowest, text by code point.
    """
    return last_per_key(df, keys, lead, in_order, tasks)


def change_set(incoming: DataFrame, stored: DataFrame | None, null_safe: bool = True,
               ignore=(), keep_unchanged: bool = False, keys=KEY, latest=None) -> DataFrame:
    """Incoming rows (one per key) that are new or differ from the stored row.

    Adds ``change_kind``: ``new`` or ``changed``.  Columns in ``ignore`` are
    carried but not compared.  With ``keep_unchanged`` every incoming row is
    returned, unchanged ones with a NULL ``change_kind``.  With
    ``null_safe=False`` a change to or from NULL alone is not seen.  With
    ``latest``, a list of columns, a stored row is changed only by one that
    sorts after it by these and then by the others (see ``one_per_key``).

    Only keys and row hashes of the stored side are shuffled, unless one of
    the last two options needs its values.
    """
    keys = tuple(keys)
    cols = [c for c in incoming.columns if c not in keys and c not in ignore]
    if stored is None:
        return incoming.withColumn("change_kind", F.lit("new"))
    types = _joint_schema(incoming, stored, "documents")
    by_hash = null_safe and latest is None

    def values(df):
        return [(_q(c) if c in df.columns else F.lit(None)).cast(types[c].dataType).alias(c) for c in cols]

    old = stored.select(*[_q(k) for k in keys], (
        row_hash(stored, cols, types) if by_hash else F.struct(F.lit(True).alias("stored"), *values(stored))
    ).alias("__old"))
    if by_hash:
        differs = row_hash(incoming, cols, types) != F.col("__old")
    elif latest is None:
        pairs = zip(cols, values(incoming))
        differs = reduce(lambda a, b: a | b, [
            F.coalesce(new != F.col("__old").getField(c), F.lit(False)) for c, new in pairs], F.lit(False))
    else:
        new = dict(zip(cols, values(incoming)))
        order = [c for c in latest if c in cols] + [c for c in cols if c not in latest]
        differs = (F.struct(*[new[c] for c in order])
                   > F.struct(*[F.col("__old").getField(c).alias(c) for c in order]))
    kind = F.when(F.col("__old").isNull(), F.lit("new")).when(differs, F.lit("changed"))
    out = incoming.join(old, list(keys), "left").withColumn("change_kind", kind)
    if not keep_unchanged:
        out = out.where(F.col("change_kind").isNotNull())
    return out.select(*[_q(c) for c in incoming.columns], "change_kind")


def merged_rows(incoming: DataFrame, stored: DataFrame, schema: T.StructType, lead=("ingested_at",),
                null_safe: bool = True, keep_latest: bool = False, keys=KEY, tasks: int | None = None) -> DataFrame:
    """What the store holds after ``incoming``: one row per key, in the order of the keys.

    Adds ``change_kind`` (``new``, ``changed``, or NULL where the stored row stays) and
    ``colliding``, true when the incoming rows of a key differ.  The options are those
    of :func:`publish`.  Rows of both sides are shuffled and sorted once: a key's stored
    row comes first and the incoming row to keep comes last.
    """
    keys = tuple(keys)
    order = [c for c in lead if c in incoming.columns]
    order += [c for c in incoming.columns if c not in keys and c not in order]
    held = [c for c in schema.names if c not in keys]

    def side(df, is_stored):
        values = [(_q(c) if c in df.columns else F.lit(None)).cast(schema[c].dataType).alias(c) for c in schema.names]
        return df.select(*values, F.lit(is_stored).alias("__stored"))

    is_stored = F.col("__stored")
    rows = dealt(side(incoming, False).unionByName(side(stored, True)), keys, in_order=True, tasks=tasks)
    rows = rows.withColumn("__hash", F.when(~is_stored, row_hash(rows, order)))
    by_key = Window.partitionBy(*[_q(k) for k in keys]).orderBy(is_stored.desc(), *[_q(c) for c in order])
    # Only columns as they are go into the window: what it computes itself would be sorted along.
    old = {c: F.col(f"__old{i}") for i, c in enumerate(held)}
    found = rows.select(
        *[_q(c) for c in schema.names], "__stored", F.lead("__stored").over(by_key).alias("__next"),
        F.first("__stored").over(by_key).alias("__held"),
        *[F.first(_q(c)).over(by_key).alias(f"__old{i}") for i, c in enumerate(held)],
        F.min("__hash").over(by_key).alias("__low"), F.max("__hash").over(by_key).alias("__high"),
    ).where(F.col("__next").isNull())

    if keep_latest:
        differs = F.struct(*[_q(c).alias(f"c{i}") for i, c in enumerate(order)]) > F.struct(
            *[old[c].alias(f"c{i}") for i, c in enumerate(order)])
    elif null_safe:
        differs = reduce(lambda a, b: a | b, [~_q(c).eqNullSafe(old[c]) for c in order], F.lit(False))
    else:
        differs = reduce(lambda a, b: a | b, [F.coalesce(_q(c) != old[c], F.lit(False)) for c in order], F.lit(False))
    kind = (F.when(is_stored, F.lit(None).cast("string"))
             .when(~F.col("__held"), F.lit("new")).when(differs, F.lit("changed")))
    found = found.withColumn("change_kind", kind)
    stays = F.col("__held") & F.col("change_kind").isNull()
    return found.select(
        *[_q(c) if c in keys else F.when(stays, old[c]).otherwise(_q(c)).alias(c) for c in schema.names],
        "change_kind", F.coalesce(F.col("__low") != F.col("__high"), F.lit(False)).alias("colliding"))


def pending_changes(spark: SparkSession, df: DataFrame, target: str, container: str,
                    data_type: str, lead=("ingested_at",), null_safe: bool = True,
                    extra_keys=()) -> DataFrame:
    """The rows a publish of ``df`` would write, with ``change_kind``; nothing is written."""
    keys = KEY + tuple(extra_keys)
    incoming = one_per_key(df, lead, keys, tasks=enough_tasks(spark, df.count())).drop("colliding")
    return change_set(incoming, read_slice(spark, target, container, data_type), null_safe,
                      keys=keys)


def _null_key_guard(df: DataFrame, what: str) -> DataFrame:
    """Fail the job, before anything is committed, on a NULL ``year`` or ``id``."""
    bad = F.col("year").isNull() | F.col("id").isNull()
    message = F.lit(f"documents for {what} with a NULL year or id")
    return df.where(F.coalesce(F.when(bad, F.raise_error(message)).cast("boolean"), F.lit(True)))


def _raise_key_errors(run, what: str):
    """Run ``run()``; a NULL-key failure raised inside a task becomes a ValueError."""
    try:
        return run()
    except ValueError:
        raise
    except Exception as err:
        if f"documents for {what} with a NULL year or id" in str(err):
            raise ValueError(f"documents for {what} with a NULL year or id") from None
        raise


_WIDTHS = (T.ByteType(), T.ShortType(), T.IntegerType(), T.LongType())


def _wider(old: T.DataType, new: T.DataType, what: str) -> T.DataType:
    """The type that holds values of both; an error if there is none."""
    if old == new or isinstance(new, T.NullType):
        return old
    if old in _WIDTHS and new in _WIDTHS:
        return max(old, new, key=_WIDTHS.index)
    if {old, new} == {T.FloatType(), T.DoubleType()}:
        return T.DoubleType()
    raise ValueError(f"{what} is stored as {old.simpleString()}, not {new.simpleString()}")


def _joint_schema(df: DataFrame, stored: DataFrame | None, what: str) -> T.StructType:
    """The columns of ``df`` and of what is stored, each wide enough for both."""
    types = {f.name: f.dataType for f in stored.schema} if stored is not None else {}
    for f in df.schema:
        types[f.name] = (_wider(types[f.name], f.dataType, f"{f.name!r} of {what}")
                         if f.name in types else f.dataType)
    return T.StructType([T.StructField(n, t) for n, t in types.items()])


def _record_schema(spark: SparkSession, path: str, schema: T.StructType, within) -> None:
    level = [] if within is None else [T.StructField(PART, T.IntegerType())]
    write_text(spark, f"{path}/{SCHEMA}", T.StructType([*schema, *level]).json())


def unsorted_writes(spark: SparkSession) -> SparkSession:
    """A session whose tasks write several partitions side by side.

    By default a task sorts all its rows by partition first, which spills when it
    reads large files.
    """
    other = spark.newSession()
    other.conf.set("spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FILES))
    return other


def _fingerprints(df: DataFrame, options) -> dict:
    """For each year of ``df`` its number of rows and a text that only the same rows, in any order, share.

    It also tells apart other columns and other ``options``.
    """
    how = hashlib.sha256(json.dumps([df.schema.json(), *options]).encode()).hexdigest()
    sums = [F.sum(F.col(f"hash.{c}").cast("decimal(20,0)")).alias(c) for c in "ab"]
    found = df.select("year", row_hash(df, df.columns).alias("hash")).groupBy("year").agg(F.count(F.lit(1)).alias("rows"), *sums)
    return {r["year"]: (r["rows"], f"{r['rows']} {r['a']} {r['b']} {how}") for r in found.collect()}


def _files_by_year(stored: DataFrame) -> dict[str, str]:
    """For each stored year a digest of its files' names, which are new whenever it is rewritten."""
    found: dict[str, list[str]] = {}
    for file in stored.inputFiles():
        year, name = file.rsplit("/year=", 1)[1].split("/", 1)
        found.setdefault(year, []).append(name)
    return {year: hashlib.sha256("\n".join(sorted(names)).encode()).hexdigest() for year, names in found.items()}


def _receipts(spark: SparkSession, path: str) -> dict[str, dict]:
    return json.loads(read_text(spark, f"{path}/{RECEIPTS}") or "{}")


def _record_receipts(spark: SparkSession, path: str, stored: DataFrame, arrived: dict, colliding: dict) -> None:
    """Note what was published last for each year of ``arrived``, and which files hold the result."""
    files = _files_by_year(stored)
    new = {str(y): {"rows": rows, "files": files.get(str(y)), "colliding": colliding.get(y, 0)} for y, (_, rows) in arrived.items()}
    write_text(spark, f"{path}/{RECEIPTS}", json.dumps({**_receipts(spark, path), **new}))


def _finish_interrupted(spark: SparkSession, path: str) -> None:
    """Put in place merged years that an interrupted publish left complete."""
    for merged in folders(spark, path, MERGED):
        if read_text(spark, f"{merged}/_ready") and read_text(spark, f"{merged}/_in_place") is None:
            _replace_partitions(spark, merged, path)


def _replace_partitions(spark: SparkSession, merged: str, path: str) -> None:
    """Put the partitions that ``merged`` names as ready in place; all others keep their files."""
    ready = json.loads(read_text(spark, f"{merged}/_ready"))
    # A bare list of levels, as earlier versions wrote it, stands for all partitions there.
    levels, touched = (ready, None) if isinstance(ready, list) else (ready["levels"], ready["touched"])
    df = unsorted_writes(spark).read.parquet(f"{merged}/years")
    if touched is not None:
        df = df.where(reduce(lambda a, b: a | b, [
            reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lit(v)) for c, v in zip(levels, values)])
            for values in touched]))
    _put_in_place(df.drop(*ADDED), path, levels)
    write_text(spark, f"{merged}/_in_place", "")


def _put_in_place(df: DataFrame, path: str, levels: list[str]) -> None:
    if len(levels) > 1:
        # Merged rows are in the order of years and ids: only parts of a year must be gathered.
        df = df.hint("rebalance", *map(F.col, levels))
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*levels).parquet(path)


def _warn_collisions(n: int, container: str, data_type: str) -> None:
    if n:
        log.warning("%s/%s: %d keys held by several different rows; the last by the "
                    "documented order is stored", container, data_type, n)


def publish(spark: SparkSession, df: DataFrame, target: str, container: str, data_type: str,
            lead=("ingested_at",), null_safe: bool = True, extra_keys=(),
            within=None, years=None, keep_latest: bool = False) -> PublishReport:
    """Write the new and changed documents of ``df`` into one slice.

    Returns the counts of new and changed rows, years rewritten and keys held
    by several different rows.  Empty input, or input equal to what is
    stored, writes nothing.

    ``extra_keys`` widens the stored key beyond ``(year, id)``, for example
    with a game number or a position, so that rows sharing a document id are
    all kept instead of one surviving.

    ``within`` (a column expression such as ``F.month("date")``) adds a
    storage level below ``year``, so that a change rewrites only its
    ``(year, part)`` partition instead of the whole year.  It must give the
    same value for every version of a document, which holds for anything
    computed from the key (the daily documents' ids contain their date).
    A slice keeps the levels it was first written with.

    ``years`` says which years ``df`` holds: only these are read from the store
    for the comparison, and a row of another year is an error.

    With ``keep_latest`` a stored document is replaced only by one that sorts
    after it in the order that chooses among rows of one key.  What is stored then
    doesn't depend on how rows were dealt to publishes, in which order they came,
    or whether some came again.

    Into an empty slice every row is new, so the rows are written in one job
    that also counts them and fails before committing on a NULL key.
    Otherwise the merged years are staged and counted first, then only those
    with changes are replaced.  A year whose rows all came in the last publish
    too is neither shuffled nor staged, unless ``years`` announces a small delivery.
    """
    keys = KEY + tuple(extra_keys)
    for k in keys:
        if k not in df.columns:
            raise ValueError(f"documents for {container}/{data_type} need a {k!r} column")
    what = f"{container}/{data_type}"
    if PART in df.columns:
        raise ValueError(f"documents for {what} have a column {PART!r}, which the store uses")
    path = ensure_slice(spark, target, container, data_type)
    _finish_interrupted(spark, path)
    if years is not None:
        other = F.lit(f"documents for {what} of a year that was not announced")
        df = df.where(F.when(F.col("year").isNull() | F.col("year").isin(list(years)), F.lit(True))
                       .otherwise(F.raise_error(other).cast("boolean")))
    raw = read_slice(spark, target, container, data_type, keep_part=True)
    stored = raw.drop(PART) if raw is not None and PART in raw.columns else raw
    if raw is not None and (PART in raw.columns) != (within is not None):
        raise ValueError(f"{what} is stored {'with' if PART in raw.columns else 'without'} a "
                         f"level below year; publish it the same way")
    no_part = F.lit(None).cast("int")
    schema = _joint_schema(df, stored, what)
    arrived = _fingerprints(df, [list(keys), list(lead), null_safe, keep_latest]) if years is None else {}
    n_incoming = sum(n for n, _ in arrived.values()) if years is None else df.count()

    if stored is None:
        _record_schema(spark, path, schema, within)
        seen = Observation(f"publish {what} {uuid.uuid4().hex}")
        # Few, large files: rows come in the order of years, and are counted before the write.
        keyed = _null_key_guard(one_per_key(df, lead, keys, in_order=True, tasks=enough_tasks(spark, n_incoming)), what)
        if within is not None:
            keyed, within = keyed.withColumn(PART, within.cast("int")), F.col(PART)
            keyed = keyed.hint("rebalance", F.col("year"), within)
        rows = keyed.observe(
            seen,
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("colliding")).alias("colliding"),
            F.collect_set("year").alias("years"),
            F.collect_set(F.struct(F.col("year"), within if within is not None else no_part))
             .alias("parts"),
            *[F.count_if(F.col("colliding") & F.col("year").eqNullSafe(F.lit(y))).alias(f"colliding in {y}") for y in arrived],
        )
        written = (rows.drop("colliding").write.mode("overwrite")
                   .option("partitionOverwriteMode", "dynamic")
                   .partitionBy("year", *([PART] if within is not None else [])))
        _raise_key_errors(lambda: written.parquet(path), what)
        m = seen.get
        _warn_collisions(m["colliding"], container, data_type)
        # No column is read for this, only the row counts that the files record.
        now = read_slice(spark, target, container, data_type) if m["rows"] else None
        per_year = now.groupBy("year").count().collect() if now is not None else []
        if now is not None and arrived:
            _record_receipts(spark, path, now, arrived, {y: m[f"colliding in {y}"] for y in arrived})
        return PublishReport(container, data_type, m["rows"], 0, len(m["years"]), m["colliding"],
                             len(m["parts"]), {r["year"]: (r["count"], 0) for r in per_year})

    n_collide = 0
    if years is None:
        receipts, files = _receipts(spark, path), _files_by_year(raw)
        same = [y for y, (_, rows) in arrived.items() if (r := receipts.get(str(y))) and r["rows"] == rows
                and r["files"] is not None and r["files"] == files.get(str(y))]
        n_collide = sum(receipts[str(y)]["colliding"] for y in same)
        arrived = {y: a for y, a in arrived.items() if y not in same}
        if not arrived:
            _warn_collisions(n_collide, container, data_type)
            return PublishReport(container, data_type, colliding_keys=n_collide)
        if same:
            df = df.where(F.col("year").isNull() | ~F.col("year").isin(same))
        years, n_incoming = list(arrived), sum(n for n, _ in arrived.values())
    stored = stored.where(F.col("year").isin([y for y in years if y is not None]))
    tasks = enough_tasks(spark, n_incoming + stored.count())
    merged = merged_rows(_null_key_guard(df, what), stored, schema, lead, null_safe, keep_latest, keys, tasks)
    levels = ["year"]
    if within is not None:
        merged = merged.withColumn(PART, within.cast("int"))
        levels.append(PART)
    staging = f"{path}/{MERGED}{uuid.uuid4().hex}"
    try:
        _raise_key_errors(lambda: merged.write.parquet(f"{staging}/years"), what)
        # Only these columns are read for the counts.
        summary = (spark.read.schema(merged.schema).parquet(f"{staging}/years")
                        .groupBy(*levels, "change_kind")
                        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("colliding")).alias("colliding"))
                        .collect())
        colliding = {y: sum(r["colliding"] for r in summary if r["year"] == y) for y in arrived or {r["year"] for r in summary}}
        n_collide += sum(colliding.values())
        _warn_collisions(n_collide, container, data_type)
        changes = [r for r in summary if r["change_kind"] is not None]
        touched = sorted({tuple(r[c] for c in levels) for r in changes}, key=str)
        changed_years = sorted({values[0] for values in touched})

        def rows_of(kind, *of):
            return sum(r["rows"] for r in changes if r["change_kind"] == kind and (not of or r["year"] in of))

        report = PublishReport(container, data_type, rows_of("new"), rows_of("changed"), len(changed_years), n_collide,
                               len(touched), {y: (rows_of("new", y), rows_of("changed", y)) for y in changed_years})
        if touched:
            _record_schema(spark, path, schema, within)
            write_text(spark, f"{staging}/_ready", json.dumps({"levels": levels, "touched": touched}))
            _replace_partitions(spark, staging, path)
        if arrived:
            _record_receipts(spark, path, read_slice(spark, target, container, data_type), arrived, colliding)
        return report
    finally:
        # Complete years that are not in place yet are kept for the next publish.
        if read_text(spark, f"{staging}/_ready") is None or read_text(spark, f"{staging}/_in_place") is not None:
            remove_own(spark, staging)


def stored_documents(spark: SparkSession, target: str, container: str, data_type: str,
                     columns) -> DataFrame:
    """The stored slice with ``columns`` first, in that order."""
    df = read_slice(spark, target, container, data_type)
    if df is None:
        raise ValueError(f"nothing stored in {container}/{data_type}")
    rest = [c for c in df.columns if c not in columns]
    return df.select(*[_q(c) for c in columns], *[_q(c) for c in rest])


# ------------------------------------------------------------------ queries

def _daily(spark, root):
    from scorebook.plans.batting import batter_daily

    return batter_daily(spark, root)


def publish_first_load(spark: SparkSession, root: str) -> DataFrame:
    """The batter daily slice as stored after publishing into an empty store."""
    target = fresh_dir(spark, "store")
    docs = _daily(spark, root)
    publish(spark, docs, target, "batter", "daily")
    return stored_documents(spark, target, "batter", "daily", docs.columns)


def rerun_report(spark: SparkSession, docs: DataFrame, target: str, container: str,
                 data_type: str) -> PublishReport:
    """Publish ``docs`` twice; the report of the second publish."""
    publish(spark, docs, target, container, data_type)
    return publish(spark, docs, target, container, data_type)


def publish_rerun_noop(spark: SparkSession, root: str) -> DataFrame:
    """Counts written by a second publish of the same batter daily slice."""
    target = fresh_dir(spark, "store")
    report = rerun_report(spark, _daily(spark, root), target, "batter", "daily")
    schema = "rows_new bigint, rows_changed bigint, years_rewritten bigint"
    return spark.createDataFrame(
        [(report.rows_new, report.rows_changed, report.years_rewritten)], schema)
