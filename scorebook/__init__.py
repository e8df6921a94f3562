"""scorebook: baseball season statistics as Spark DataFrame jobs.

The package reads raw game logs, season records, situational splits and
pitcher-versus-batter matchups from Parquet, rolls games up to seasons,
derives batting, pitching, fielding and base-running metrics, and publishes
the results into keyed, year-partitioned tables, rewriting only what changed.

Layout:

* ``sources``   reading input tables, column checks, roster, input audit
* ``functions`` column expressions: rounded ratios, innings, ids, split rules
* ``operators`` reusable DataFrame operators: latest value, keyed dedup, sketches
* ``plans``     the statistics tables themselves, one module per subject
* ``store``     change detection and the year-partitioned upsert sink
* ``jobs``      the statistics job and the matchup job
* ``streaming`` Structured Streaming versions of the game-log tables
"""

__all__ = ["sources", "functions", "operators", "plans", "store", "jobs", "streaming"]
