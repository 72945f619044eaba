"""Exact positions within groups that stay balanced when one group is huge.

A window partitioned by the group puts every row of a group into one task, and a
single league-season can hold a large share of all teams. But most places are decided
by a few columns of small range, such as points and goal difference. Rows are numbered
among those equal in these columns only, and a small table of counts per value tells
how many rows of the group come before them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.session import stored


@dataclass(frozen=True)
class Order:
    """How rows are ordered: `lead` maps columns of small range to their sort order, `rest` breaks ties.

    The last entry of `rest` must be unique within a group, which makes positions deterministic.
    """

    lead: Mapping[str, Column]
    rest: Sequence[Column]


def number_rows(df: DataFrame, by: Sequence[str], orders: Mapping[str, Order]) -> DataFrame:
    """Add a 1-based row number within each `by` group for every entry of `orders`, under its name.

    Group keys may be null; nulls form a group. The input is needed twice: for its rows, and
    for the counts that all orders share. So it is worked out once and stored.
    """
    by = list(by)
    df = stored(df, "numbered")
    keys = list(dict.fromkeys([*by, *[c for order in orders.values() for c in order.lead]]))
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    before, places = [], {}
    for name, order in orders.items():
        equal = [*by, *order.lead]
        up_to_here = F.sum("_rows").over(Window.partitionBy(*by).orderBy(*order.lead.values()))
        before.append((up_to_here - F.sum("_rows").over(Window.partitionBy(*equal))).alias(f"_before_{name}"))
        among_equals = F.row_number().over(Window.partitionBy(*equal).orderBy(*order.rest))
        places[name] = (among_equals + F.col(f"_before_{name}")).cast("long")
    offsets = counts.select(*[F.col(k).alias(f"_key_{k}") for k in keys], *before)
    same = [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys]
    return df.join(offsets, same).withColumns(places).drop(*offsets.columns)
