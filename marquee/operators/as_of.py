"""As-of join: to each row the newest state known at its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_as_of(rows: DataFrame, states: DataFrame, key: str, time: str) -> DataFrame:
    """Every row with a struct ``state``: the newest of ``states`` with the same key and a time not after the row's.

    Both have ``key`` and ``time``; states of one key and time must not repeat.
    ``state`` is null without such a state, and for a null key. Rows and states
    are put in one order per key, and each row takes the last state before it, so
    no row meets more than one state.
    """
    now, row, state = F.col(time).alias("_time"), F.struct(*rows.columns), F.struct(*states.columns)
    events = (states.filter(F.col(key).isNotNull())
              .select(F.col(key).alias("_key"), now, F.lit(0).alias("_kind"), F.lit(None).cast(rows.schema).alias("_row"), state.alias("_state"))
              .union(rows.filter(F.col(key).isNotNull())
                     .select(F.col(key).alias("_key"), now, F.lit(1).alias("_kind"), row.alias("_row"), F.lit(None).cast(states.schema).alias("_state"))))
    so_far = Window.partitionBy("_key").orderBy("_time", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    found = (events.withColumn("state", F.last("_state", ignorenulls=True).over(so_far))
             .filter("_kind = 1").select("_row.*", "state"))
    return found.union(rows.filter(F.col(key).isNull()).withColumn("state", F.lit(None).cast(states.schema)))
