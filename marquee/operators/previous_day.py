"""Value of the same key on the previous calendar day.

A range frame of exactly one day back on ``unix_date`` sees only the row dated
d - 1, so a gap of days gives null, unlike ``lag``. The window is partitioned
by the key, whose group holds at most one row per date.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def previous_day_value(key: str, value: str, date_col: str = "snapshot_date") -> Column:
    w = (Window.partitionBy(key)
         .orderBy(F.unix_date(F.col(date_col)))
         .rangeBetween(-1, -1))
    return F.max(F.col(value)).over(w)

