"""Count temporal triangles: a contacts b, then b contacts c, then c contacts a, within a time limit.

Time is bucketed into periods as long as the limit. A cycle that starts in one period ends in that
period or the next, so each period only needs the contacts of those two. The directed triangles of
this subgraph are the candidate routes. Running counts over each route's timeline then count its
cycles without enumerating them.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    unix_micros,
    when,
)

from tightknit.functions.calendar import MICROS_PER_SECOND, period_number
from tightknit.functions.columns import explode_rows, int_div
from tightknit.operators.directed import directed_cycles
from tightknit.operators.edges import complete_pairs
from tightknit.plans.lookups import balanced_join
from tightknit.plans.scratch import materialize

_FIRST, _SECOND, _THIRD = 1, 2, 3
_ROUTE_COLUMNS = ("origin", "relay", "returner")


def relay_cycles(
    pairs: DataFrame,
    timestamp_col: str = "sent_at",
    max_duration: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Return ``vertex, cycles, routes, fastest_seconds`` for each vertex that starts a cycle."""
    limit_micros = max_duration // timedelta(microseconds=1)
    contact_period = period_number(col("time"), limit_micros)
    contacts = materialize(
        complete_pairs(pairs, self_loops=False)
        .select("src", "dst", unix_micros(timestamp_col).alias("time"))
        .dropna()
        .distinct()
        .withColumn("period", explode(array(contact_period - 1, contact_period)))
    )
    route_contacts = balanced_join(
        _route_legs(contacts), contacts, ["period", "src", "dst"]
    )
    timelines = route_contacts.filter(
        (col("leg") != _FIRST) | (col("period") == contact_period)
    )
    route_stats = (
        _closing_contacts(timelines, limit_micros)
        .groupBy(*_ROUTE_COLUMNS)
        .agg(F.sum("cycles").alias("cycles"), F.min("duration").alias("duration"))
    )
    return route_stats.groupBy(col("origin").alias("vertex")).agg(
        F.sum("cycles").alias("cycles"),
        count("*").alias("routes"),
        int_div(F.min("duration"), MICROS_PER_SECOND).alias("fastest_seconds"),
    )


def _route_legs(contacts: DataFrame) -> DataFrame:
    """Return ``period``, the route columns and ``leg, src, dst`` for each rotation of each cycle."""
    rotations = explode_rows(
        *(dict(zip(_ROUTE_COLUMNS, corners)) for corners in ("xyz", "yzx", "zxy"))
    )
    legs = explode_rows(
        {"leg": lit(_FIRST), "src": "origin", "dst": "relay"},
        {"leg": lit(_SECOND), "src": "relay", "dst": "returner"},
        {"leg": lit(_THIRD), "src": "returner", "dst": "origin"},
    )
    routes = directed_cycles(contacts, scope=["period"]).select("period", rotations)
    return routes.select("period", *_ROUTE_COLUMNS, legs)


def _closing_contacts(timelines: DataFrame, limit_micros: int) -> DataFrame:
    """Return the third-leg contacts that complete ``cycles``, with the shortest ``duration``.

    A first leg at ``s`` and a third leg at ``t`` form ``relays before t - relays up to s`` cycles.
    The total over all first legs within the time limit is computed as a difference of running sums.
    """
    route_window = Window.partitionBy("period", *_ROUTE_COLUMNS).orderBy("time")
    through_current = route_window.rangeBetween(Window.unboundedPreceding, 0)
    preceding = route_window.rangeBetween(Window.unboundedPreceding, -1)
    expired = route_window.rangeBetween(Window.unboundedPreceding, -limit_micros - 1)
    is_start = col("leg") == _FIRST
    is_relay = col("leg") == _SECOND

    running_counts = timelines.withColumns(
        {
            "relays": count_if(is_relay).over(preceding),
            "missed": when(
                is_start, count_if(is_relay).over(through_current)
            ).otherwise(0),
            "starts": count_if(is_start).over(preceding)
            - count_if(is_start).over(expired),
            "last_start": F.max(when(is_start, col("time"))).over(preceding),
        }
    )
    missed = F.sum("missed").over(preceding) - coalesce(
        F.sum("missed").over(expired), lit(0)
    )
    last_relayed_start = F.max(when(is_relay, col("last_start"))).over(preceding)
    return running_counts.withColumns(
        {
            "cycles": col("starts") * col("relays") - missed,
            "duration": col("time") - last_relayed_start,
        }
    ).filter((col("leg") == _THIRD) & (col("cycles") > 0))
