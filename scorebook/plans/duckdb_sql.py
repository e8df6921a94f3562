"""The statistics tables restated as DuckDB SQL over the input tables.

Each constant computes one table from views named after the input tables
(``batter_games``, ``team_seasons`` and so on).  They are an independent
statement of what the Spark plans compute, used by the test suite to compare
results.  Two engine differences are bridged here:

* Spark rounds half up on the double's shortest decimal form; DuckDB rounds
  binary doubles.  ``_round`` goes through text and DECIMAL to match Spark.
* Spark's ``try_divide`` gives NULL on a zero divisor; here ``NULLIF`` does.
"""

from __future__ import annotations

from scorebook.functions.splits import (
    BATTER_SPLIT_RULES,
    DEFAULT_SPLIT_CLASS,
    PITCHER_SPLIT_RULES,
)


def _round(expr: str, places: int) -> str:
    return f"round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,20)), {places})::DOUBLE"


def _div(num: str, den: str) -> str:
    return f"(({num}) / NULLIF(({den}), 0))"


_YEAR = "CAST(year(date) AS INTEGER)"

BATTING_TOTALS = f"""
SELECT id, {_YEAR} AS year, count(*) AS G,
  CAST(sum(PA) AS BIGINT) AS PA, CAST(sum(AB) AS BIGINT) AS AB, CAST(sum(R) AS BIGINT) AS R,
  CAST(sum(H) AS BIGINT) AS H, CAST(sum(doubles) AS BIGINT) AS "2B",
  CAST(sum(triples) AS BIGINT) AS "3B", CAST(sum(HR) AS BIGINT) AS HR,
  CAST(sum(RBI) AS BIGINT) AS RBI, CAST(sum(BB) AS BIGINT) AS BB,
  CAST(sum(HBP) AS BIGINT) AS HBP, CAST(sum(SO) AS BIGINT) AS SO,
  CAST(sum(GDP) AS BIGINT) AS GDP
FROM batter_games GROUP BY id, year(date)
"""

BATTER_LAST_AVERAGE = f"""
SELECT id, year, AVG FROM (
  SELECT id, {_YEAR} AS year, seasonAVG AS AVG,
    row_number() OVER (PARTITION BY id, year(date)
                       ORDER BY date DESC, ingested_at DESC, seasonAVG DESC NULLS LAST) AS rn
  FROM batter_games) WHERE rn = 1
"""

BATTER_SEASON_ASSEMBLY = """
SELECT b.id, b.year, b.name, b.team, b.SF, d.GO, d.AO
FROM batter_season_basic b LEFT JOIN batter_season_detail d ON b.id = d.id AND b.year = d.year
"""

BATTER_YEARLY = f"""
WITH g AS ({BATTING_TOTALS}),
l AS ({BATTER_LAST_AVERAGE}),
t AS (SELECT team_name AS team, year, team_G FROM team_seasons WHERE discipline = 'batter'),
base AS (
  SELECT b.id, b.year, b.name, b.team, b.SF, d.GO, d.AO, g.G, g.PA, g.AB, g.R, g.H, g."2B", g."3B",
    g.HR, g.RBI, g.BB, g.HBP, g.SO, g.GDP, l.AVG,
    CASE WHEN floor(t.team_G * 3.1::DOUBLE) <= g.PA THEN 'Y' ELSE 'N' END AS is_regulated
  FROM batter_season_basic b
  LEFT JOIN batter_season_detail d ON b.id = d.id AND b.year = d.year
  LEFT JOIN g ON b.id = g.id AND b.year = g.year
  LEFT JOIN l ON b.id = l.id AND b.year = l.year
  LEFT JOIN t ON b.team = t.team AND b.year = t.year),
m1 AS (SELECT *, H + "2B" + "3B" * 2 + HR * 3 AS TB, "2B" + "3B" + HR AS XBH FROM base),
m2 AS (SELECT *, {_round(_div('TB', 'AB'), 3)} AS SLG,
         {_round(_div('H + BB + HBP', 'AB + BB + HBP + SF'), 3)} AS OBP FROM m1),
m3 AS (SELECT *, {_round('SLG + OBP', 3)} AS OPS, {_round('SLG - AVG', 3)} AS ISOP,
         {_round('(OBP * 1.8::DOUBLE + SLG) / 4.0::DOUBLE', 3)} AS GPA,
         {_round(_div('GO', 'AO'), 2)} AS "GO/AO", {_round(_div('BB', 'SO'), 2)} AS "BB/K" FROM m2)
SELECT concat_ws('_', id, year, 'yearly') AS id, id AS player_id, year, name, team, SF, GO, AO,
  G, PA, AB, R, H, "2B", "3B", HR, RBI, BB, HBP, SO, GDP, AVG, is_regulated,
  TB, SLG, OBP, OPS, XBH, ISOP, GPA, "GO/AO", "BB/K", 'yearly' AS data_type
FROM m3
"""

QUALIFIED_BATTERS = f"""
SELECT y.player_id, y.year, y.name, y.team, y.PA,
  CAST(floor(t.team_G * 3.1::DOUBLE) AS BIGINT) AS threshold, y.OPS
FROM ({BATTER_YEARLY}) y
LEFT JOIN (SELECT team_name, year, team_G FROM team_seasons WHERE discipline = 'batter') t
  ON y.team = t.team_name AND y.year = t.year
WHERE y.is_regulated = 'Y'
"""

BATTER_DAILY = f"""
SELECT concat_ws('_', id, date, 'daily') AS id, id AS player_id, date, PA, AB, R, H,
  doubles AS "2B", triples AS "3B", HR, RBI, BB, HBP, SO, GDP, seasonAVG, throwing, hitting,
  opponent, ingested_at, {_YEAR} AS year, {_round(_div('H', 'AB'), 3)} AS gameAVG,
  'daily' AS data_type
FROM batter_games
"""


def _classify(rules) -> str:
    cases = []
    for needles, label in rules:
        cond = " OR ".join(f"contains(category, '{n}')" for n in needles)
        cases.append(f"WHEN {cond} THEN '{label}'")
    return "CASE " + " ".join(cases) + f" ELSE '{DEFAULT_SPLIT_CLASS}' END"


_BATTER_CASE = _classify(BATTER_SPLIT_RULES)
_PITCHER_CASE = _classify(PITCHER_SPLIT_RULES)


def _situation(table: str, case: str) -> str:
    return f"""
SELECT concat_ws('_', id, year, category, 'situation') AS id, id AS player_id, year, category,
  PA, AB, H, HR, BB, SO, AVG, {case} AS super_category, 'situation' AS data_type
FROM {table}
"""


def _split_classes(table: str, case: str) -> str:
    return f"""
SELECT category, {case} AS super_category, count(*) AS rows FROM {table} GROUP BY category
"""


BATTER_SITUATION = _situation("batter_splits", _BATTER_CASE)
PITCHER_SITUATION = _situation("pitcher_splits", _PITCHER_CASE)
BATTER_SPLIT_CLASSES = _split_classes("batter_splits", _BATTER_CASE)
PITCHER_SPLIT_CLASSES = _split_classes("pitcher_splits", _PITCHER_CASE)

BATTER_HANDEDNESS = "SELECT DISTINCT id AS player_id, throwing, hitting FROM batter_games"
PITCHER_HANDEDNESS = "SELECT DISTINCT id AS player_id, throwing, hitting FROM pitcher_games"


def _profile(yearly: str, games: str, data_type: str) -> str:
    return f"""
SELECT concat_ws('_', CAST(y.player_id AS INTEGER), '{data_type}') AS id,
  CAST(y.player_id AS INTEGER) AS player_id, y.year, y.team, y.name, y.is_regulated,
  h.throwing, h.hitting, f.POS AS position, '{data_type}' AS data_type
FROM ({yearly}) y
LEFT JOIN (SELECT DISTINCT id, throwing, hitting FROM {games}) h
  ON CAST(y.player_id AS INTEGER) = h.id
LEFT JOIN fielding_seasons f ON CAST(y.player_id AS INTEGER) = f.id AND y.year = f.year
"""


BATTER_PROFILE = _profile(BATTER_YEARLY, "batter_games", "batter")

LATE_ROWS_AFFECTED_SEASONS = f"""
SELECT id, {_YEAR} AS year,
  count_if(ingested_at > TIMESTAMPTZ '2025-09-01 00:00:00+00') AS late_rows,
  count_if(ingested_at <= TIMESTAMPTZ '2025-09-01 00:00:00+00') AS G_before,
  count(*) AS G_after,
  CAST(sum(H) FILTER (WHERE ingested_at <= TIMESTAMPTZ '2025-09-01 00:00:00+00') AS BIGINT) AS H_before,
  CAST(sum(H) AS BIGINT) AS H_after
FROM batter_games GROUP BY id, year(date)
HAVING count_if(ingested_at > TIMESTAMPTZ '2025-09-01 00:00:00+00') > 0
"""

PITCHING_TOTALS = f"""
SELECT id, {_YEAR} AS year, count(*) AS G,
  CAST(sum(H) AS BIGINT) AS H, CAST(sum(HR) AS BIGINT) AS HR, CAST(sum(BB) AS BIGINT) AS BB,
  CAST(sum(HBP) AS BIGINT) AS HBP, CAST(sum(SO) AS BIGINT) AS SO, CAST(sum(R) AS BIGINT) AS R,
  CAST(sum(ER) AS BIGINT) AS ER, CAST(sum(CAST(round(IP * 3) AS BIGINT)) AS BIGINT) AS outs,
  count(*) FILTER (WHERE res = '승') AS W, count(*) FILTER (WHERE res = '패') AS L, count(*) FILTER (WHERE res = '세') AS SV,
  count(*) FILTER (WHERE res = '홀') AS HLD
FROM pitcher_games GROUP BY id, year(date)
"""

PITCHING_DECISIONS = f"""
SELECT id, year, W, L, SV, HLD, {_round(_div('W', 'W + L'), 3)} AS WPCT FROM (
  SELECT id, {_YEAR} AS year, count(*) FILTER (WHERE res = '승') AS W, count(*) FILTER (WHERE res = '패') AS L,
    count(*) FILTER (WHERE res = '세') AS SV, count(*) FILTER (WHERE res = '홀') AS HLD
  FROM pitcher_games GROUP BY id, year(date))
"""

PITCHER_LAST_ERA = f"""
SELECT id, year, ERA FROM (
  SELECT id, {_YEAR} AS year, seasonERA AS ERA,
    row_number() OVER (PARTITION BY id, year(date)
                       ORDER BY date DESC, ingested_at DESC, seasonERA DESC NULLS LAST) AS rn
  FROM pitcher_games) WHERE rn = 1
"""

_INNINGS = "(floor(outs / 3) + CASE outs % 3 WHEN 0 THEN 0.0 WHEN 1 THEN 0.333 ELSE 0.667 END)"

PITCHER_INNINGS = f"""
SELECT id, year, outs, {_INNINGS} AS IP FROM (
  SELECT id, {_YEAR} AS year, CAST(sum(CAST(round(IP * 3) AS BIGINT)) AS BIGINT) AS outs
  FROM pitcher_games GROUP BY id, year(date))
"""

_Z = "coalesce"
PITCHER_YEARLY = f"""
WITH g AS ({PITCHING_TOTALS}),
e AS ({PITCHER_LAST_ERA}),
base AS (
  SELECT p.id, p.year, p.name, p.team, {_Z}(p.TBF, 0) AS TBF, {_Z}(p.NP, 0) AS NP,
    {_Z}(p.SF, 0) AS SF, {_Z}(p.SAC, 0) AS SAC, {_Z}(p.doubles, 0) AS "2B",
    {_Z}(p.triples, 0) AS "3B", {_Z}(e.ERA, 0) AS ERA, {_Z}(g.G, 0) AS G, {_Z}(g.H, 0) AS H,
    {_Z}(g.HR, 0) AS HR, {_Z}(g.BB, 0) AS BB, {_Z}(g.HBP, 0) AS HBP, {_Z}(g.SO, 0) AS SO,
    {_Z}(g.R, 0) AS R, {_Z}(g.ER, 0) AS ER, {_Z}(g.outs, 0) AS outs, {_Z}(g.W, 0) AS W,
    {_Z}(g.L, 0) AS L, {_Z}(g.SV, 0) AS SV, {_Z}(g.HLD, 0) AS HLD
  FROM pitcher_seasons p
  LEFT JOIN e ON p.id = e.id AND p.year = e.year
  LEFT JOIN g ON p.id = g.id AND p.year = g.year),
m1 AS (SELECT *, {_round(_div('W', 'W + L'), 3)} AS WPCT, {_INNINGS} AS IP FROM base),
m2 AS (SELECT *,
    {_round(_div('H + BB', 'IP'), 2)} AS WHIP,
    {_round(_div('H', 'TBF - BB - HBP - SF - SAC'), 3)} AS AVG,
    {_round(_div('H - HR', 'TBF - BB - HBP - SAC - SO - HR'), 3)} AS BABIP,
    {_round(_div('NP', 'G'), 1)} AS "P/G",
    {_round(_div('NP', 'IP'), 1)} AS "P/IP",
    {_round(_div('SO', 'IP') + ' * 9.0::DOUBLE', 2)} AS "K/9",
    {_round(_div('BB', 'IP') + ' * 9.0::DOUBLE', 2)} AS "BB/9",
    {_round(_div('SO', 'BB'), 2)} AS "K/BB",
    {_round(_div('H + BB + HBP', 'TBF - SAC'), 3)} AS OBP,
    {_round(_div('H + "2B" + "3B" * 2 + HR * 3', 'TBF - BB - HBP - SF - SAC'), 3)} AS SLG
  FROM m1),
m3 AS (SELECT *, {_round('OBP + SLG', 3)} AS OPS FROM m2)
SELECT concat_ws('_', m3.id, m3.year, 'yearly') AS id, m3.id AS player_id, m3.year, name, m3.team,
  TBF, NP, SF, SAC, "2B", "3B", ERA, G, H, HR, BB, HBP, SO, R, ER, W, L, SV, HLD,
  {_Z}(WPCT, 0) AS WPCT, IP, {_Z}(WHIP, 0) AS WHIP, {_Z}(AVG, 0) AS AVG, {_Z}(BABIP, 0) AS BABIP,
  {_Z}("P/G", 0) AS "P/G", {_Z}("P/IP", 0) AS "P/IP", {_Z}("K/9", 0) AS "K/9",
  {_Z}("BB/9", 0) AS "BB/9", {_Z}("K/BB", 0) AS "K/BB", {_Z}(OBP, 0) AS OBP,
  {_Z}(SLG, 0) AS SLG, {_Z}(OPS, 0) AS OPS,
  CASE WHEN t.team_G <= IP THEN 'Y' ELSE 'N' END AS is_regulated, 'yearly' AS data_type
FROM m3 LEFT JOIN (SELECT team_name, year, team_G FROM team_seasons WHERE discipline = 'pitcher') t
  ON m3.team = t.team_name AND m3.year = t.year
"""

QUALIFIED_PITCHERS = f"""
SELECT y.player_id, y.year, y.name, y.team, y.IP, y.ERA, t.team_G
FROM ({PITCHER_YEARLY}) y
LEFT JOIN (SELECT team_name, year, team_G FROM team_seasons WHERE discipline = 'pitcher') t
  ON y.team = t.team_name AND y.year = t.year
WHERE y.is_regulated = 'Y'
"""

PITCHER_DAILY = f"""
SELECT concat_ws('_', id, date, 'daily') AS id, id AS player_id, date, H, HR, BB, HBP, SO, R, ER,
  res, seasonERA, throwing, hitting, NP, opponent, ingested_at, {_round('IP', 3)} AS IP,
  {_YEAR} AS year, 'daily' AS data_type
FROM pitcher_games
"""

PITCHER_PROFILE = _profile(PITCHER_YEARLY, "pitcher_games", "pitcher")

FIELDER_YEARLY = f"""
SELECT concat_ws('_', id, year, 'yearly') AS id, id AS player_id, year, POS, G,
  {_round('IP', 3)} AS IP, PO, A, E, SB, CS,
  {_round(_div('PO + A', 'PO + A + E'), 3)} AS FPCT,
  {_round(_div('CS', 'SB + CS') + ' * 100.0::DOUBLE', 1)} AS CS_per, 'yearly' AS data_type
FROM fielding_seasons
"""

RUNNER_YEARLY = f"""
SELECT concat_ws('_', id, year, 'yearly') AS id, id AS player_id, year, G, SB, CS, OOB,
  SB + CS AS SBA, {_round(_div('SB', 'SB + CS') + ' * 100.0::DOUBLE', 1)} AS SB_per,
  'yearly' AS data_type
FROM running_seasons
"""

PLAYER_POSITIONS = "SELECT year, id AS player_id, POS AS position FROM fielding_seasons"

TEAM_DOCUMENTS = """
SELECT team_name, year, discipline, team_G, W, L, discipline AS data_type,
  concat_ws('_', team_name, year, discipline) AS id
FROM team_seasons
"""

MATCHUP_DOCUMENTS = """
SELECT *, 'versus' AS data_type, concat_ws('_', pitcher_id, batter_id, year, 'versus') AS id
FROM matchups
"""

MATCHUP_PITCHERS = """
SELECT pitcher_id, pitcher, pitcher_team, year, 'player_pitcher' AS data_type,
  concat_ws('_', pitcher_id, year, 'player_pitcher') AS id
FROM (SELECT DISTINCT pitcher_id, pitcher, pitcher_team, year FROM matchups)
"""

MATCHUP_BATTERS = """
SELECT batter_id, batter, batter_team, year, 'player_batter' AS data_type,
  concat_ws('_', batter_id, year, 'player_batter') AS id
FROM (SELECT DISTINCT batter_id, batter, batter_team, year FROM matchups)
"""

def _collisions(name: str, slice_sql: str) -> str:
    return f"""
SELECT '{name}' AS slice, year, id, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS copies FROM ({slice_sql}) GROUP BY ALL)
GROUP BY year, id HAVING count(*) > 1
"""


DOCUMENT_ID_COLLISIONS = "UNION ALL".join(_collisions(n, q) for n, q in (
    ("fielder_yearly", FIELDER_YEARLY), ("runner_yearly", RUNNER_YEARLY),
    ("team_documents", TEAM_DOCUMENTS), ("batter_yearly", BATTER_YEARLY),
    ("batter_daily", BATTER_DAILY), ("batter_situation", BATTER_SITUATION),
    ("pitcher_yearly", PITCHER_YEARLY), ("pitcher_daily", PITCHER_DAILY),
    ("pitcher_situation", PITCHER_SITUATION), ("batter_profile", BATTER_PROFILE),
    ("pitcher_profile", PITCHER_PROFILE), ("matchup_documents", MATCHUP_DOCUMENTS),
    ("matchup_pitchers", MATCHUP_PITCHERS), ("matchup_batters", MATCHUP_BATTERS),
))

BATTER_CURRENT_SEASON = f"""
SELECT * FROM ({BATTER_YEARLY})
WHERE year = 2025 AND player_id IN (SELECT id FROM roster)
"""

# Every table above, by the name it is published and registered under.
TABLES: dict[str, str] = {
    "batting_totals": BATTING_TOTALS,
    "batter_last_average": BATTER_LAST_AVERAGE,
    "batter_season_assembly": BATTER_SEASON_ASSEMBLY,
    "batter_yearly": BATTER_YEARLY,
    "qualified_batters": QUALIFIED_BATTERS,
    "batter_daily": BATTER_DAILY,
    "batter_situation": BATTER_SITUATION,
    "batter_split_classes": BATTER_SPLIT_CLASSES,
    "batter_handedness": BATTER_HANDEDNESS,
    "batter_profile": BATTER_PROFILE,
    "late_rows_affected_seasons": LATE_ROWS_AFFECTED_SEASONS,
    "pitching_totals": PITCHING_TOTALS,
    "pitching_decisions": PITCHING_DECISIONS,
    "pitcher_last_era": PITCHER_LAST_ERA,
    "pitcher_innings": PITCHER_INNINGS,
    "pitcher_yearly": PITCHER_YEARLY,
    "qualified_pitchers": QUALIFIED_PITCHERS,
    "pitcher_daily": PITCHER_DAILY,
    "pitcher_situation": PITCHER_SITUATION,
    "pitcher_split_classes": PITCHER_SPLIT_CLASSES,
    "pitcher_handedness": PITCHER_HANDEDNESS,
    "pitcher_profile": PITCHER_PROFILE,
    "fielder_yearly": FIELDER_YEARLY,
    "runner_yearly": RUNNER_YEARLY,
    "player_positions": PLAYER_POSITIONS,
    "team_documents": TEAM_DOCUMENTS,
    "matchup_documents": MATCHUP_DOCUMENTS,
    "matchup_pitchers": MATCHUP_PITCHERS,
    "matchup_batters": MATCHUP_BATTERS,
    "document_id_collisions": DOCUMENT_ID_COLLISIONS,
    "batter_current_season": BATTER_CURRENT_SEASON,
}
