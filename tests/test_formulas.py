"""Worked examples and edge cases of the season metrics, on rows built here."""

# Players, teams and games here are made up for the tests.

from datetime import date, datetime

import pytest

from scorebook.functions import BATTER_SPLIT_RULES, PITCHER_SPLIT_RULES, classify
from scorebook.plans.batting import batter_game_documents, batter_season_lines, season_last_average
from scorebook.plans.fielding import fielding_documents, running_documents
from scorebook.plans.pitching import pitcher_season_lines, season_innings

BATTER_GAMES = ("id bigint, date date, PA bigint, AB bigint, R bigint, H bigint, doubles bigint, "
                "triples bigint, HR bigint, RBI bigint, BB bigint, HBP bigint, SO bigint, GDP bigint, "
                "seasonAVG double, throwing string, hitting string, opponent string, "
                "ingested_at timestamp")
PITCHER_GAMES = ("id bigint, date date, IP double, H bigint, HR bigint, BB bigint, HBP bigint, "
                 "SO bigint, R bigint, ER bigint, res string, seasonERA double, throwing string, "
                 "hitting string, NP bigint, opponent string, ingested_at timestamp")
BASIC = "id bigint, year int, name string, team string, SF bigint"
DETAIL = "id bigint, year int, GO bigint, AO bigint"
TEAMS = "team_name string, year int, discipline string, team_G bigint, W bigint, L bigint"
PITCHER_SEASONS = ("id bigint, year int, name string, team string, TBF bigint, NP bigint, SF bigint, "
                   "SAC bigint, doubles bigint, triples bigint")


def _bgame(pid, d, pa, ab, h, b2, b3, hr, bb, hbp, so, avg, ts=None):
    return (pid, d, pa, ab, 0, h, b2, b3, hr, 0, bb, hbp, so, 0, avg, "우투", "우타", "T",
            ts or datetime(d.year, d.month, d.day, 22))


def _pgame(pid, d, ip, h, hr, bb, hbp, so, res, era=None, ts=None):
    return (pid, d, ip, h, hr, bb, hbp, so, 0, 0, res, era, "우투", "우타", 90, "T",
            ts or datetime(d.year, d.month, d.day, 22))


def test_batter_season_worked_example(spark):
    games = spark.createDataFrame([
        _bgame(7, date(2025, 4, 1), 5, 4, 2, 1, 0, 0, 1, 0, 1, 0.5),
        _bgame(7, date(2025, 4, 2), 6, 5, 2, 0, 0, 1, 0, 0, 1, 0.444),
        _bgame(7, date(2025, 4, 3), 1, 0, 0, 0, 0, 0, 0, 1, 0, 0.444),
    ], BATTER_GAMES)
    basic = spark.createDataFrame([(7, 2025, "가", "A", 1)], BASIC)
    detail = spark.createDataFrame([(7, 2025, 3, 1)], DETAIL)
    teams = spark.createDataFrame([("A", 2025, "batter", 4, 2, 2)], TEAMS)
    r = batter_season_lines(basic, detail, games, teams).first().asDict()
    expect = {"id": "7_2025_yearly", "G": 3, "PA": 12, "AVG": 0.444, "TB": 8, "SLG": 0.889,
              "OBP": 0.5, "OPS": 1.389, "XBH": 2, "ISOP": 0.445, "GPA": 0.447, "GO/AO": 3.0,
              "BB/K": 0.5, "is_regulated": "Y", "data_type": "yearly"}
    assert {k: r[k] for k in expect} == expect
    assert [x.gameAVG for x in batter_game_documents(games).orderBy("date").collect()] == [0.5, 0.4, None]


def test_batter_without_games_and_threshold_edges(spark):
    basic = spark.createDataFrame([(1, 2025, "a", "A", 0), (2, 2025, "b", "A", 0),
                                   (3, 2025, "c", "A", 0), (4, 2025, "d", None, 0)], BASIC)
    detail = spark.createDataFrame([], DETAIL)
    games = spark.createDataFrame(
        [_bgame(1, date(2025, 5, 1), 446, 400, 100, 0, 0, 0, 40, 0, 50, 0.25),
         _bgame(2, date(2025, 5, 1), 445, 400, 100, 0, 0, 0, 40, 0, 50, 0.25),
         _bgame(4, date(2025, 5, 1), 500, 400, 100, 0, 0, 0, 40, 0, 50, 0.25)], BATTER_GAMES)
    teams = spark.createDataFrame([("A", 2025, "batter", 144, 70, 74),
                                   ("A", 2025, "pitcher", 1, 70, 74)], TEAMS)
    rows = {r.player_id: r for r in batter_season_lines(basic, detail, games, teams).collect()}
    assert (rows[1].is_regulated, rows[2].is_regulated) == ("Y", "N")
    assert rows[3].G is None and rows[3].PA is None and rows[3].SLG is None
    assert rows[3].is_regulated == "N"
    assert rows[4].is_regulated == "N"   # no team row


def test_last_average_tie_breaks(spark):
    d = date(2025, 6, 1)
    games = spark.createDataFrame([
        _bgame(1, d, 4, 4, 1, 0, 0, 0, 0, 0, 0, 0.300, datetime(2025, 6, 1, 20)),
        _bgame(1, d, 4, 4, 1, 0, 0, 0, 0, 0, 0, 0.310, datetime(2025, 6, 1, 23)),   # latest arrival
        _bgame(1, date(2025, 5, 1), 4, 4, 1, 0, 0, 0, 0, 0, 0, 0.9),
        _bgame(2, d, 4, 4, 1, 0, 0, 0, 0, 0, 0, None, datetime(2025, 6, 1, 20)),
        _bgame(2, d, 4, 4, 1, 0, 0, 0, 0, 0, 0, 0.2, datetime(2025, 6, 1, 20)),    # value beats NULL
        _bgame(3, d, 4, 4, 1, 0, 0, 0, 0, 0, 0, 0.1, datetime(2025, 6, 1, 10)),
        _bgame(3, d, 4, 4, 1, 0, 0, 0, 0, 0, 0, None, datetime(2025, 6, 1, 11)),   # NULL chosen stays
    ], BATTER_GAMES)
    got = {r.id: r.AVG for r in season_last_average(games).collect()}
    assert got == {1: 0.31, 2: 0.2, 3: None}


def _pitcher_setup(spark, games, seasons, team_g):
    teams = spark.createDataFrame([("A", 2025, "pitcher", team_g, 1, 1)], TEAMS)
    return {r.player_id: r.asDict() for r in pitcher_season_lines(
        spark.createDataFrame(seasons, PITCHER_SEASONS),
        spark.createDataFrame(games, PITCHER_GAMES), teams).collect()}


def test_pitcher_season_worked_example(spark):
    games = [_pgame(9, date(2025, 4, 1), 6 + 1 / 3, 6, 1, 2, 1, 7, "승", 1.42),
             _pgame(9, date(2025, 4, 8), 6.333, 5, 0, 2, 0, 6, "패", 1.42)]
    seasons = [(9, 2025, "나", "A", 53, 200, 1, 1, 2, 1)]
    r = _pitcher_setup(spark, games, seasons, 13)[9]
    expect = {"IP": 12.667, "WPCT": 0.5, "WHIP": 1.18, "AVG": 0.239, "BABIP": 0.303, "P/G": 100.0,
              "P/IP": 15.8, "K/9": 9.24, "BB/9": 2.84, "K/BB": 3.25, "OBP": 0.308, "SLG": 0.391,
              "OPS": 0.699, "is_regulated": "N", "W": 1, "L": 1, "G": 2}
    assert {k: r[k] for k in expect} == expect


def test_pitcher_edge_cases(spark):
    third = 1 / 3
    games = [_pgame(1, date(2025, 4, d), third, 0, 0, 0, 0, 0, None) for d in (1, 2, 3)]
    games += [_pgame(2, date(2025, 4, 1), 0.333, 0, 0, 0, 0, 1, " 승")]
    seasons = [(1, 2025, "a", "A", 3, 9, 0, 0, None, None), (2, 2025, "b", "A", 1, 4, 0, 0, 0, 0),
               (3, 2025, "c", "A", 0, None, 0, 0, 0, 0)]
    rows = _pitcher_setup(spark, games, seasons, 1)
    assert rows[1]["IP"] == 1.0 and rows[1]["is_regulated"] == "Y"
    assert rows[2]["K/9"] == 27.03 and rows[2]["K/BB"] == 0 and rows[2]["W"] == 0
    assert (rows[3]["G"], rows[3]["IP"], rows[3]["ERA"], rows[3]["WHIP"]) == (0, 0.0, 0.0, 0.0)
    innings = {r.id: (r.outs, r.IP) for r in season_innings(
        spark.createDataFrame(games, PITCHER_GAMES)).collect()}
    assert innings == {1: (3, 1.0), 2: (1, 0.333)}


def test_fielding_and_running_rates(spark):
    fielding = spark.createDataFrame(
        [(1, 2025, "포수", 100, 1000.9999999973, 200, 97, 3, 20, 10),
         (2, 2025, "내야수", 10, 50.0, 0, 0, 0, None, None)],
        "id bigint, year int, POS string, G bigint, IP double, PO bigint, A bigint, E bigint, "
        "SB bigint, CS bigint")
    f = {r.player_id: r for r in fielding_documents(fielding).collect()}
    assert (f[1].FPCT, f[1].CS_per, f[1].IP, f[1].id) == (0.99, 33.3, 1001.0, "1_2025_yearly")
    assert (f[2].FPCT, f[2].CS_per) == (None, None)
    running = spark.createDataFrame([(1, 2025, 50, 23, 57, 2), (2, 2025, 10, 0, 0, 0),
                                     (3, 2025, 10, 5, None, 0)],
                                    "id bigint, year int, G bigint, SB bigint, CS bigint, OOB bigint")
    r = {x.player_id: (x.SBA, x.SB_per) for x in running_documents(running).collect()}
    assert r == {1: (80, 28.7), 2: (0, None), 3: (None, None)}


LABELS = ["3-2", "1-3회", "7회", "연장", "좌투수", "2아웃", "좌타자", "우타자", "4번타자", "4번", "만루",
          None, " 7회 ", "1번타자"]


def test_split_rules_batter_and_pitcher(spark):
    df = spark.createDataFrame([(c,) for c in LABELS], "category string")
    out = df.select("category", classify("category", BATTER_SPLIT_RULES).alias("b"),
                    classify("category", PITCHER_SPLIT_RULES).alias("p")).collect()
    got = {r.category: (r.b, r.p) for r in out}
    assert got == {
        "3-2": ("볼카운트", "볼카운트"), "1-3회": ("볼카운트", "볼카운트"), "7회": ("이닝", "이닝"),
        "연장": ("이닝", "이닝"), "좌투수": ("투수유형", "주자상황"), "2아웃": ("아웃카운트", "아웃카운트"),
        "좌타자": ("타순", "타자유형"), "우타자": ("타순", "타자유형"), "4번타자": ("타순", "타순"),
        "4번": ("주자상황", "타순"), "만루": ("주자상황", "주자상황"), None: ("주자상황", "주자상황"),
        " 7회 ": ("이닝", "이닝"), "1번타자": ("타순", "타순"),
    }


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_results_do_not_depend_on_ansi_or_time_zone(spark, ansi):
    old_ansi = spark.conf.get("spark.sql.ansi.enabled")
    old_tz = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
        test_batter_season_worked_example(spark)
        test_pitcher_edge_cases(spark)
        test_fielding_and_running_rates(spark)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old_ansi)
        spark.conf.set("spark.sql.session.timeZone", old_tz)
