"""The keyed, year-partitioned store: first load, upsert, reruns and reads."""

# Players, teams and games here are made up for the tests.

import glob
import os
from datetime import date, datetime

import pytest

from scorebook.store.published import (
    PART,
    change_set,
    decode_epoch_day,
    merged_rows,
    one_per_key,
    pending_changes,
    publish,
    read_slice,
    read_slice_or_empty,
    slice_path,
)

SCHEMA = "id string, player_id bigint, date date, H bigint, gameAVG double, ingested_at timestamp, year int"


def _docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _row(pid, day, h, avg, ts, year=None):
    d = date(2024, 4, day)
    return (f"{pid}_{d}_daily", pid, d, h, avg, datetime(2024, 4, day, ts), year or d.year)


def _stored(spark, target):
    df = read_slice(spark, target, "batter", "daily")
    return sorted(tuple(r) for r in df.select("id", "player_id", "date", "H", "gameAVG", "ingested_at", "year").collect())


def _files(target):
    return sorted(glob.glob(os.path.join(target, "batter", "daily", "year=*", "*.parquet")))


def test_first_load_keeps_one_row_per_key_by_total_order(spark, scratch):
    rows = [
        _row(1, 1, 1, 0.25, 10),
        _row(1, 1, 2, 0.5, 12),          # same key, later arrival: this one is kept
        _row(1, 1, 2, 0.5, 12),          # exact repeat
        _row(2, 2, None, None, 9),
        _row(2, 2, 0, None, 9),          # same arrival, larger H wins over NULL
    ]
    report = publish(spark, _docs(spark, rows), scratch, "batter", "daily")
    assert (report.rows_new, report.rows_changed, report.years_rewritten) == (2, 0, 1)
    assert report.colliding_keys == 2
    stored = _stored(spark, scratch)
    assert [r[3] for r in stored] == [2, 0]


def test_survivor_does_not_depend_on_partitioning(spark, scratch):
    rows = [_row(p, d, h, None, t) for p in range(5) for d in (1, 2) for h, t in ((1, 5), (2, 5), (0, 7))]
    a = one_per_key(_docs(spark, rows).repartition(7)).collect()
    b = one_per_key(_docs(spark, list(reversed(rows))).coalesce(1)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_null_key_is_rejected(spark, scratch):
    rows = [_row(1, 1, 1, 0.5, 10), (None, 2, date(2024, 4, 2), 1, 0.5, datetime(2024, 4, 2), 2024)]
    with pytest.raises(ValueError, match="NULL year or id"):
        publish(spark, _docs(spark, rows), scratch, "batter", "daily")
    assert read_slice(spark, scratch, "batter", "daily") is None


def test_rerun_and_empty_input_write_nothing(spark, scratch):
    docs = _docs(spark, [_row(1, 1, 1, 0.5, 10), _row(2, 3, 0, 0.0, 11)])
    publish(spark, docs, scratch, "batter", "daily")
    before = {f: os.path.getmtime(f) for f in _files(scratch)}
    again = publish(spark, docs, scratch, "batter", "daily")
    assert (again.rows_new, again.rows_changed, again.years_rewritten) == (0, 0, 0)
    empty = publish(spark, docs.limit(0), scratch, "batter", "daily")
    assert empty.rows_written == 0
    assert {f: os.path.getmtime(f) for f in _files(scratch)} == before


def test_upsert_adds_replaces_and_keeps(spark, scratch):
    old = [
        _row(1, 1, 1, 0.5, 10),
        _row(2, 2, 1, None, 10),
        _row(3, 3, 0, 0.0, 10),
        ("old_doc", 4, date(2023, 5, 1), 3, 0.3, datetime(2023, 5, 1), 2023),
    ]
    publish(spark, _docs(spark, old), scratch, "batter", "daily")
    untouched = [f for f in _files(scratch) if "year=2023" in f]
    stamp = {f: os.path.getmtime(f) for f in untouched}
    new = [
        _row(1, 1, 1, 0.5, 10),           # unchanged
        _row(2, 2, 1, 0.25, 10),          # NULL -> value: changed
        _row(5, 4, 2, 1.0, 10),           # new key
    ]
    report = publish(spark, _docs(spark, new), scratch, "batter", "daily")
    assert (report.rows_new, report.rows_changed, report.years_rewritten) == (1, 1, 1)
    stored = _stored(spark, scratch)
    assert [r[0] for r in stored] == sorted(["1_2024-04-01_daily", "2_2024-04-02_daily",
                                             "3_2024-04-03_daily", "5_2024-04-04_daily", "old_doc"])
    assert dict((r[0], r[4]) for r in stored)["2_2024-04-02_daily"] == 0.25
    assert {f: os.path.getmtime(f) for f in untouched} == stamp


def test_null_safe_comparison_can_be_turned_off(spark, scratch):
    publish(spark, _docs(spark, [_row(2, 2, 1, None, 10)]), scratch, "batter", "daily")
    new = _docs(spark, [_row(2, 2, 1, 0.25, 10)])
    assert pending_changes(spark, new, scratch, "batter", "daily").count() == 1
    assert pending_changes(spark, new, scratch, "batter", "daily", null_safe=False).count() == 0


def test_column_missing_from_store_counts_as_null(spark, scratch):
    docs = _docs(spark, [_row(1, 1, 1, 0.5, 10), _row(2, 2, 0, None, 10)])
    docs.drop("gameAVG").write.partitionBy("year").parquet(slice_path(scratch, "batter", "daily"))
    changes = pending_changes(spark, docs, scratch, "batter", "daily").collect()
    assert [(r.player_id, r.change_kind) for r in changes] == [(1, "changed")]
    publish(spark, docs, scratch, "batter", "daily")
    got = {r.player_id: r.gameAVG for r in read_slice(spark, scratch, "batter", "daily").collect()}
    assert got == {1: 0.5, 2: None}


def test_store_only_columns_are_ignored(spark, scratch):
    docs = _docs(spark, [_row(1, 1, 1, 0.5, 10)])
    from pyspark.sql import functions as F
    docs.withColumn("extra", F.lit("x")).write.partitionBy("year").parquet(
        slice_path(scratch, "batter", "daily"))
    assert change_set(docs, read_slice(spark, scratch, "batter", "daily")).count() == 0


def test_day_numbers_read_back_as_dates(spark, scratch):
    from pyspark.sql import functions as F
    docs = _docs(spark, [_row(1, 1, 1, 0.5, 10)])
    docs.withColumn("date", F.unix_date("date")).write.partitionBy("year").parquet(
        slice_path(scratch, "batter", "daily"))
    back = read_slice_or_empty(spark, scratch, "batter", "daily", docs.schema)
    assert back.collect() == docs.collect()
    assert decode_epoch_day(docs).schema == docs.schema


def test_missing_slice_reads_as_empty(spark, scratch):
    docs = _docs(spark, [_row(1, 1, 1, 0.5, 10)])
    assert read_slice_or_empty(spark, scratch, "batter", "daily", docs.schema).count() == 0


def test_one_changed_season_rewrites_only_that_year(spark, scratch):
    from pyspark.sql import functions as F

    from scorebook.plans.batting import batter_daily
    docs = batter_daily(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    publish(spark, docs, scratch, "batter", "daily")
    others = {f: os.path.getmtime(f) for f in _files(scratch) if "year=2020" not in f}
    changed = docs.withColumn("H", F.when(F.col("year") == 2020, F.col("H") + 1).otherwise(F.col("H")))
    report = publish(spark, changed, scratch, "batter", "daily")
    assert report.years_rewritten == 1 and report.rows_new == 0 and report.rows_changed > 0
    assert {f: os.path.getmtime(f) for f in _files(scratch) if "year=2020" not in f} == others
    stored = read_slice(spark, scratch, "batter", "daily")
    assert stored.count() == docs.select("year", "id").distinct().count()


def test_extra_keys_keep_rows_that_share_a_document_id(spark, scratch):
    from pyspark.sql import functions as F
    rows = [_row(1, 1, 1, 0.25, 10), _row(1, 1, 2, 0.5, 12)]
    docs = _docs(spark, rows).withColumn("game", F.hour("ingested_at"))
    report = publish(spark, docs, scratch, "batter", "daily", extra_keys=("game",))
    assert (report.rows_new, report.colliding_keys) == (2, 0)
    again = publish(spark, docs, scratch, "batter", "daily", extra_keys=("game",))
    assert again.rows_written == 0
    assert read_slice(spark, scratch, "batter", "daily").count() == 2


def test_month_level_rewrites_only_the_changed_month(spark, scratch):
    from pyspark.sql import functions as F

    from scorebook.plans.batting import batter_daily
    docs = batter_daily(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    month = F.month("date")
    first = publish(spark, docs, scratch, "batter", "daily", within=month)
    assert first.partitions_rewritten > first.years_rewritten
    files = sorted(glob.glob(os.path.join(scratch, "batter", "daily", "year=*", f"{PART}=*", "*.parquet")))
    may = f"year=2020/{PART}=5/"
    others = {f: os.path.getmtime(f) for f in files if may not in f}
    assert others and len(others) < len(files)
    changed = docs.withColumn("H", F.when((F.col("year") == 2020) & (F.month("date") == 5),
                                          F.col("H") + 1).otherwise(F.col("H")))
    report = publish(spark, changed, scratch, "batter", "daily", within=month)
    assert (report.years_rewritten, report.partitions_rewritten) == (1, 1)
    assert {f: os.path.getmtime(f) for f in files if may not in f} == others
    stored = read_slice(spark, scratch, "batter", "daily")
    assert PART not in stored.columns
    assert stored.count() == docs.select("year", "id").distinct().count()
    assert publish(spark, changed, scratch, "batter", "daily", within=month).rows_written == 0
    with pytest.raises(ValueError, match="level below year"):
        publish(spark, changed, scratch, "batter", "daily")


def test_only_announced_years_are_compared(spark, scratch):
    old = ("old_doc", 4, date(2023, 5, 1), 3, 0.3, datetime(2023, 5, 1), 2023)
    publish(spark, _docs(spark, [_row(1, 1, 1, 0.5, 10), old]), scratch, "batter", "daily")
    report = publish(spark, _docs(spark, [_row(1, 1, 2, 0.5, 10), _row(2, 1, 2, 0.5, 10)]), scratch,
                     "batter", "daily", years=[2024])
    assert report.by_year == {2024: (1, 1)}
    assert len(_stored(spark, scratch)) == 3
    with pytest.raises(Exception, match="not announced"):
        publish(spark, _docs(spark, [old]), scratch, "batter", "daily", years=[2024])


def test_keep_latest_does_not_depend_on_order_or_repeats(spark, scratch):
    rows = [_row(1, 1, 1, 0.25, 10), _row(1, 1, None, None, 12), _row(1, 1, 2, 0.5, 12), _row(2, 2, 0, None, 9)]
    want = sorted(tuple(r)[:-1] for r in one_per_key(_docs(spark, rows)).select(
        "id", "player_id", "date", "H", "gameAVG", "ingested_at", "year", "colliding").collect())
    for name, batches in (("forwards", [[0], [1], [2], [3]]), ("backwards", [[3], [2], [1], [0]]),
                          ("replayed", [[2, 3], [0, 1], [2, 3], [0, 1]])):
        target = os.path.join(scratch, name)
        for batch in batches:
            last = publish(spark, _docs(spark, [rows[i] for i in batch]), target, "batter", "daily", keep_latest=True)
        assert _stored(spark, target) == want, name
    assert last.rows_written == 0


def test_wider_stored_types_are_no_change(spark, scratch):
    docs = _docs(spark, [_row(1, 1, 1, 0.5, 10), _row(2, 1, None, None, 10)])
    publish(spark, docs, scratch, "batter", "daily")
    narrow = docs.withColumn("H", docs.H.cast("int"))
    assert publish(spark, narrow, scratch, "batter", "daily").rows_written == 0


def test_stored_side_of_the_comparison_sends_no_values(spark, scratch):
    docs = _docs(spark, [_row(1, 1, 1, 0.5, 10)])
    publish(spark, docs, scratch, "batter", "daily")
    plan = change_set(docs, read_slice(spark, scratch, "batter", "daily"))._jdf.queryExecution()
    joined = [line for line in plan.optimizedPlan().toString().splitlines() if "__old" in line and "Project" in line]
    assert any("xxhash64" in line for line in joined)


def test_incoming_and_stored_rows_are_shuffled_once(spark, scratch):
    docs = _docs(spark, [_row(1, 1, 1, 0.5, 10)])
    publish(spark, docs, scratch, "batter", "daily")
    merged = merged_rows(docs, read_slice(spark, scratch, "batter", "daily"), docs.schema)
    for df in (merged, one_per_key(docs, in_order=True)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange ") == 1, plan


def test_columns_only_the_store_has_stay_with_unchanged_documents(spark, scratch):
    from pyspark.sql import functions as F
    docs = _docs(spark, [_row(1, 1, 1, 0.5, 10), _row(2, 2, 1, 0.5, 10), _row(3, 3, 1, 0.5, 10)])
    publish(spark, docs.withColumn("extra", F.lit("x")), scratch, "batter", "daily")
    report = publish(spark, _docs(spark, [_row(1, 1, 1, 0.5, 10), _row(2, 2, 4, 0.5, 10)]), scratch, "batter", "daily")
    assert (report.rows_new, report.rows_changed) == (0, 1)
    stored = {r.player_id: (r.H, r.extra) for r in read_slice(spark, scratch, "batter", "daily").collect()}
    assert stored == {1: (1, "x"), 2: (4, None), 3: (1, "x")}


def test_large_publishes_are_dealt_to_more_tasks(spark, scratch, monkeypatch):
    """With few shuffle partitions, tasks would sort more than fits in memory."""
    monkeypatch.setattr("scorebook.operators.dedup.ROWS_PER_TASK", 10)
    rows = [_row(p, d, 1, 0.5, 10) for p in range(12) for d in range(1, 21)]
    publish(spark, _docs(spark, rows), scratch, "batter", "daily")
    assert len(_files(scratch)) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    changes = pending_changes(spark, _docs(spark, rows), scratch, "batter", "daily")
    assert "hashpartitioning(year#" in (plan := changes._jdf.queryExecution().executedPlan().toString())
    assert ", 24)" in plan
    report = publish(spark, _docs(spark, [*rows, _row(99, 1, 1, 0.5, 10)]), scratch, "batter", "daily")
    assert (report.rows_new, report.rows_changed) == (1, 0)
    assert len(_stored(spark, scratch)) == len(rows) + 1


def test_a_merge_sorts_only_documents_and_one_hash(spark, scratch):
    """Values that a window computes itself would be sorted along with the documents."""
    docs = _docs(spark, [_row(1, 1, 1, 0.5, 10)])
    merged = merged_rows(docs, docs, docs.schema)._jdf.queryExecution().optimizedPlan().toString()
    below = merged.split("Window", 1)[1]
    assert "_w0" not in below.split("Repartition", 1)[0] and "Aggregate" not in merged


def test_years_that_come_again_unchanged_are_not_merged(spark, scratch, monkeypatch):
    old = ("old_doc", 4, date(2023, 5, 1), 3, 0.3, datetime(2023, 5, 1), 2023)
    rows = [_row(1, 1, 1, 0.5, 10), _row(1, 1, 2, 0.5, 10), _row(2, 3, None, 0.0, 11), old, old]
    merged = []

    def spy(incoming, *args):
        merged.append(sorted(r.year for r in incoming.select("year").distinct().collect()))
        return merged_rows(incoming, *args)

    monkeypatch.setattr("scorebook.store.published.merged_rows", spy)
    first = publish(spark, _docs(spark, rows), scratch, "batter", "daily")
    again = publish(spark, _docs(spark, rows[::-1]), scratch, "batter", "daily")
    assert (again.rows_written, again.colliding_keys, merged) == (0, first.colliding_keys, []) and first.colliding_keys == 1

    changed = [*rows[:2], _row(2, 3, 0, 0.0, 11), old, old]
    report = publish(spark, _docs(spark, changed), scratch, "batter", "daily")
    assert (report.by_year, report.colliding_keys, merged) == ({2024: (0, 1)}, 1, [[2024]])
    assert publish(spark, _docs(spark, changed), scratch, "batter", "daily").colliding_keys == 1 and len(merged) == 1

    # One copy fewer is another delivery, and so is the same one after others changed the year.
    publish(spark, _docs(spark, changed[:4]), scratch, "batter", "daily")
    publish(spark, _docs(spark, [_row(1, 1, 9, 0.5, 10)]), scratch, "batter", "daily", years=[2024])
    assert publish(spark, _docs(spark, changed[:4]), scratch, "batter", "daily").by_year == {2024: (0, 1)}
    assert merged == [[2024], [2023], [2024], [2024]]
    assert {r[0]: r[3] for r in _stored(spark, scratch)} == {"1_2024-04-01_daily": 2, "2_2024-04-03_daily": 0, "old_doc": 3}
