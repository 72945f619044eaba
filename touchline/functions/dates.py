"""Match-date parsing, season codes and period labels.

Feeds write dates day first, with one- or two-digit day and month and a two- or
four-digit year. Staging and the dashboard read two-digit years with different
century pivots, so both rules are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# day/month/year with one- or two-digit day and month, two- or four-digit year but 0000
_DAY_FIRST = r"^\d{1,2}/\d{1,2}/(\d{2}|(?!0000)\d{4})$"

# two-digit years at or above the pivot belong to the 1900s
STRICT_PIVOT = 70
LENIENT_PIVOT = 69

NOT_A_TIME = "NaT"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _day_first(text: Column, pivot: int) -> Column:
    year = F.substring_index(text, "/", -1)
    century = F.when(year >= f"{pivot}", "19").otherwise("20")
    full = F.concat(F.substring_index(text, "/", 2), F.lit("/"), century, year)
    whole = F.when(F.length(year) == 2, full).otherwise(text)
    return F.when(text.rlike(_DAY_FIRST), F.try_to_date(whole, "d/M/yyyy"))


def parse_date_strict(text) -> Column:
    """Staging rule: two-digit years from 70 are 19yy, others 20yy; anything else is null."""
    return _day_first(_col(text), STRICT_PIVOT)


def parse_date_lenient(text) -> Column:
    """Dashboard rule: as strict, but two-digit years from 69 are 19yy."""
    return _day_first(_col(text), LENIENT_PIVOT)


def season_code(date) -> Column:
    """Season code of a date: from August, yy of this and next year; before, of last and this."""
    d = _col(date)
    year = F.year(d)
    start = F.when(F.month(d) >= 8, year).otherwise(year - 1)
    return F.format_string("%02d%02d", F.pmod(start, F.lit(100)), F.pmod(start + 1, F.lit(100)))


def previous_season(season) -> Column:
    """The season code before a four-digit code: 2526 -> 2425, 0001 -> 9900."""
    s = _col(season)
    first = F.substring(s, 1, 2).cast("int")
    return F.format_string("%02d%02d", F.pmod(first + 99, F.lit(100)), first)


def season_start(season) -> Column:
    """The year in which a season of a four-digit code starts: 9596 is 1995, 2627 is 2026."""
    first = F.substring(_col(season), 1, 2).cast("int")
    return F.when(first >= STRICT_PIVOT, 1900 + first).otherwise(2000 + first)


def month_label(date) -> Column:
    """yyyy-MM of a date, or NaT when the date is null."""
    d = _col(date)
    return F.coalesce(F.date_format(d, "yyyy-MM"), F.lit(NOT_A_TIME))


def week_label(date) -> Column:
    """Monday-to-Sunday week holding the date as yyyy-MM-dd/yyyy-MM-dd, or NaT."""
    d = _col(date)
    monday = F.trunc(d, "week")
    label = F.concat(
        F.date_format(monday, "yyyy-MM-dd"), F.lit("/"), F.date_format(F.date_add(monday, 6), "yyyy-MM-dd")
    )
    return F.coalesce(label, F.lit(NOT_A_TIME))
