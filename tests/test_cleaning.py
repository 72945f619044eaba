"""Rows that are set aside can be inspected as they were written."""

from __future__ import annotations

from touchline.operators import cleaning, staging

RAW = """date string, hometeam string, awayteam string, fthg string, ftag string, ftr string, league string,
    league_code string, season string, extracted_at string"""


def test_quarantined_rows_keep_their_spelling(spark):
    tags = ("L", "L1", "2627", "now")
    rows = [
        ("01/09/2026", "Rovers", "City", "1", "0", "H", *tags),
        ("02/09/2026", "Rovers", "Town", "1", "0", "H", *tags),
        ("03/09/2026", "ROVERS ", "City", "1", "0", "A", *tags),
        (None, "City", "Rovers", None, None, None, *tags),
    ]
    matches, quarantined = cleaning.clean_matches(staging.stage_matches(spark.createDataFrame(rows, RAW)))
    assert matches.count() == 2
    found = {(r.home_team, r.listed_home, r.listed_away, *r.reasons) for r in quarantined.collect()}
    assert found == {("Rovers", "ROVERS ", "City", "score_conflict"), ("City", "City", "Rovers", "bad_date")}
