"""Running a list of slices through the store, and summarising the store."""

from __future__ import annotations

import argparse
import logging
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.jobs.slices import Inputs, Slice
from scorebook.sources.tables import read_stored
from scorebook.store.published import PublishReport, publish, read_slice

log = logging.getLogger(__name__)


def parse_args(prog: str, argv=None) -> argparse.Namespace:
    """Command-line arguments of a job: data root, target, optional slice names."""
    parser = argparse.ArgumentParser(prog=prog, description="Build and publish the slices.")
    parser.add_argument("data_root", help="folder holding the input tables")
    parser.add_argument("target", help="root of the keyed, year-partitioned store")
    parser.add_argument("--only", nargs="+", metavar="CONTAINER/DATA_TYPE",
                        help="publish only these slices")
    parser.add_argument("--by-month", action="store_true",
                        help="store game documents with a month level below the year")
    parser.add_argument("--parallel", type=int, default=4,
                        help="slices published at once (default 4)")
    return parser.parse_args(argv)


def job_session(app_name: str) -> SparkSession:
    """The session of a command-line run, with settings the jobs benefit from.

    Adaptive execution re-plans joins and partition counts from real sizes
    and splits skewed join partitions; code generation for sort-based
    aggregation speeds up the struct aggregates that pick one row per key.
    Settings given on the command line take precedence.
    """
    builder = SparkSession.builder.appName(app_name)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.codegen.aggregate.sortAggregate.enabled": "true",
    }
    spark = builder.getOrCreate()
    given = spark.sparkContext.getConf()
    for key, value in defaults.items():
        if not given.contains(key):
            spark.conf.set(key, value)
    return spark


def publish_all(spark: SparkSession, target: str, jobs, parallel: int = 4) -> list[PublishReport]:
    """Publish ``(container, data_type, documents, options)`` jobs; reports come back in their order.

    Up to ``parallel`` run at once as concurrent Spark jobs.  The first error
    cancels those not yet started and propagates.
    """
    def one(container: str, data_type: str, documents: DataFrame, options: dict) -> PublishReport:
        report = publish(spark, documents, target, container, data_type, **options)
        log.info("published %s/%s: %s", container, data_type, report)
        return report

    if parallel <= 1:
        return [one(*job) for job in jobs]
    pool = ThreadPoolExecutor(max_workers=parallel, thread_name_prefix="publish")
    try:
        futures = [pool.submit(one, *job) for job in jobs]
        for f in wait(futures, return_when=FIRST_EXCEPTION).done:
            f.result()
        return [f.result() for f in futures]
    finally:
        pool.shutdown(wait=True, cancel_futures=True)


def run_slices(spark: SparkSession, root: str, target: str, slices, input_names,
               only=None, parallel: int = 4, by_month: bool = False) -> list[PublishReport]:
    """Build and publish each slice; reports come back in slice order.

    Before anything is written, every column the jobs use must be in some
    file of its table.  ``only`` limits the run to the named
    ``container/data_type`` slices; an unknown name is an error.
    With ``by_month`` the dated slices (game documents) are stored with a
    month level below the year, so that a day's new games rewrite one month
    rather than the whole season; a store keeps the layout it started with.
    Slices are independent, so up to ``parallel`` of them are published at
    once as concurrent Spark jobs; small slices then overlap with large
    ones instead of waiting behind them.  A rerun after a stop needs no
    bookkeeping: slices already stored compare equal and write nothing, and
    a slice cut short is completed.
    """
    if unknown := set(only or ()) - set(slice_names(slices)):
        raise ValueError(f"no such slice: {', '.join(sorted(unknown))}")
    for name in input_names:
        read_stored(spark, root, name)
    inputs = Inputs(spark, root, input_names)
    todo = [s for s in slices
            if only is None or f"{s.container}/{s.data_type}" in only]

    try:
        jobs = [(s.container, s.data_type, s.build(inputs),
                 {"within": F.month("date") if by_month and s.dated else None}) for s in todo]
        return publish_all(spark, target, jobs, parallel)
    finally:
        inputs.release()


def stored_summary(spark: SparkSession, target: str, slices) -> DataFrame:
    """``(container, data_type, year, documents)`` over the stored slices."""
    parts = []
    for s in slices:
        df = read_slice(spark, target, s.container, s.data_type)
        if df is None:
            continue
        parts.append(df.groupBy("year").agg(F.count(F.lit(1)).alias("documents"))
                       .select(F.lit(s.container).alias("container"),
                               F.lit(s.data_type).alias("data_type"), "year", "documents"))
    if not parts:
        schema = "container string, data_type string, year int, documents bigint"
        return spark.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, parts)


def slice_names(slices) -> list[str]:
    return [f"{s.container}/{s.data_type}" for s in slices]


__all__ = ["Slice", "publish_all", "run_slices", "stored_summary", "slice_names"]
