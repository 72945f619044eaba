"""Feed parsing on small made-up feeds with drifted headers and broken lines."""

from __future__ import annotations

import datetime as dt

from touchline.sources import feeds

# invented fetch log and feed text, made up for this test
FILES = [
    (1, 100, "2627", "AA1", "2627/AA1.csv", 1, dt.datetime(2027, 1, 7, 6, 0, 1), "ok", 200, 10),
    (2, 100, "2627", "AA2", "2627/AA2.csv", 1, dt.datetime(2027, 1, 7, 6, 0, 2), "http_error", 503, None),
    (3, 100, "2627", "AA2", "2627/AA2.csv", 2, dt.datetime(2027, 1, 7, 6, 5, 2), "ok", 200, 10),
    (4, 200, "2627", "AA1", "2627/AA1.csv", 1, dt.datetime(2027, 1, 8, 6, 0, 1), "ok", 200, 10),
    (5, 200, "2627", "AA2", "2627/AA2.csv", 1, dt.datetime(2027, 1, 8, 6, 0, 2), "ok", 200, 10),
    (6, 300, "2627", "AA1", "2627/AA1.csv", 1, dt.datetime(2027, 1, 9, 6, 0, 1), "timeout", None, None),
]
LINES = [
    (1, 1, "﻿Div,Date,HomeTeam,AwayTeam,FTHG,FTAG,FTR\r"),
    (1, 2, "AA1,01/08/2026,Ash,Birch,2,1,H\r"),
    (1, 2, "AA1,01/08/2026,Ash,Birch,2,1,H\r"),
    (1, 3, "AA1,02/08/2026,\"Cedar, North\",Dale,,,\r"),
    (1, 4, "\r"),
    (3, 1, "HomeTeam,AwayTeam,Date,FTHG,FTAG,FTR,Venue"),
    (3, 2, "Elm,Fir,03/08/2026,1.0,1.0,D,\"Elm Park, East\""),
    (4, 1, "Div,Date,HomeTeam,AwayTeam,FTHG,FTAG,FTR"),
    (4, 2, "AA1,01/08/2026,Ash,Birch,2,2,D"),
    (4, 3, "AA1,05/08/2026,Dale,Ash,0,1,A"),
    (5, 1, "Div,Date,Home,Away,FTHG,FTAG,FTR"),
    (5, 2, "AA2,03/08/2026,Elm,Fir,1,1,D"),
    (5, 3, ",,,,,,"),
    (5, 4, "AA2,04/08/2026,Fir"),
]


def _tables(spark):
    ff = spark.createDataFrame(
        FILES,
        "file_id bigint, run_id bigint, season string, league_code string, path string, attempt int, "
        "fetched_at timestamp, status string, http_status int, size_bytes bigint",
    )
    fl = spark.createDataFrame(LINES, "file_id bigint, line_no int, text string")
    lg = spark.createDataFrame([("AA1", "First League", "X", 1), ("AA2", "Championship", "X", 2)],
                               "league_code string, league_name string, country string, tier int")
    return ff, fl, lg


def test_ingest_aligns_by_name(spark):
    ff, fl, lg = _tables(spark)
    parsed = feeds.parse_feeds(ff, fl, lg)
    assert parsed.columns[:7] == ["Div", "Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG", "FTR"]
    rows = {(r["file_id"], r["line_no"]): r for r in feeds.ingest_rows(parsed).collect()}
    assert len(rows) == 8  # copies of a line count once, the empty line is skipped
    cedar = rows[(1, 3)]
    assert cedar["HomeTeam"] == "Cedar, North" and cedar["FTHG"] is None and cedar["league"] == "First League"
    elm = rows[(3, 2)]
    assert (elm["HomeTeam"], elm["Date"], elm["FTHG"], elm["Venue"]) == ("Elm", "03/08/2026", "1.0", "Elm Park, East")
    assert elm["Div"] is None and elm["extracted_at"] == "2027-01-07T06:05:02.000000"
    assert rows[(5, 2)]["HomeTeam"] is None  # that file names its team columns Home and Away


def test_drift_issues_gate_and_changes(spark):
    ff, fl, lg = _tables(spark)
    drift = {r["file_id"]: r for r in feeds.header_drift_report(ff, fl).collect()}
    assert drift[1]["has_bom"] and drift[1]["crlf"] and drift[1]["data_lines"] == 2
    assert drift[3]["order_changed"] and drift[3]["missing"] == []
    assert drift[5]["missing"] == ["HomeTeam", "AwayTeam"]
    parsed = feeds.parse_feeds(ff, fl, lg)
    issues = {(r["file_id"], r["line_no"], r["issue"]) for r in feeds.feed_row_issues(parsed).collect()}
    assert (5, 3, "all_empty") in issues and (5, 4, "field_count") in issues and (5, 2, "null_team") in issues
    assert not any(i[0] == 1 for i in issues)
    gate = {(r["run_id"], r["check_name"]): r["passed"] for r in feeds.validate_feeds(ff, parsed).collect()}
    assert all(gate[(100, c)] for c in ("row_count", "has_home_team", "has_away_team", "has_date", "no_null_teams"))
    assert gate[(200, "has_home_team")] and not gate[(200, "no_null_teams")]
    assert not any(gate[(300, c)] for c in ("row_count", "has_home_team", "has_away_team", "has_date", "no_null_teams"))
    changes = {(r["path"], r["date"], r["home_team"], r["change"]) for r in feeds.feed_changes_between_runs(parsed).collect()}
    assert ("2627/AA1.csv", "01/08/2026", "Ash", "changed") in changes
    assert ("2627/AA1.csv", "05/08/2026", "Dale", "added") in changes
    assert ("2627/AA1.csv", "02/08/2026", "Cedar, North", "removed") in changes
    report = {(r["run_id"], r["path"]): r for r in feeds.feed_fetch_report(ff).collect()}
    assert report[(100, "2627/AA2.csv")]["attempts"] == 2 and report[(100, "2627/AA2.csv")]["received"]
    assert report[(300, "2627/AA1.csv")]["all_missing"]
