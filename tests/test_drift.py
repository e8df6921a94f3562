"""Files of one table that lack, retype or add columns."""

# The tables are made up for the tests.

from pyspark.sql import functions as F

from scorebook.sources.drift import dated_departures


def test_every_departing_file_is_named_with_its_years(spark, scratch):
    games = spark.sql("SELECT id, make_date(2020 + id % 3, 4, 1) AS date, id AS hits FROM range(9)")
    folder = f"{scratch}/game log 100%"
    parts = {2020: games, 2021: games.withColumn("hits", F.col("hits").cast("double")).withColumn("odd", F.lit("x")),
             2022: games.drop("hits")}
    for year, part in parts.items():
        part.where(F.year("date") == year).coalesce(1).write.mode("append").parquet(folder)
    games.select("id", "hits").coalesce(1).write.mode("append").parquet(folder)
    found = dated_departures(spark, folder, games.schema).collect()
    assert {(r.year, r.column_name, r.problem, r.expected_type, r.found_type, r.rows) for r in found} == {
        (2021, "hits", "retyped", "bigint", "double", 3), (2021, "odd", "extra", None, "string", 3),
        (2022, "hits", "missing", "bigint", None, 3), (None, "date", "missing", "date", None, 9)}
    assert len({r.path for r in found}) == 3


def test_a_table_without_departures_gives_no_row(spark, scratch):
    games = spark.sql("SELECT id, make_date(2020, 4, 1) AS date FROM range(9)")
    games.write.mode("append").parquet(scratch)
    assert dated_departures(spark, scratch, games.schema).count() == 0
