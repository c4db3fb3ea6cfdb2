"""Labels of the daily metrics and reports, with their thresholds as parameters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relative move against yesterday that counts as rising or falling.
RISE_FACTOR = 1.05
FALL_FACTOR = 0.95

# Velocity score cut-offs (0-100 scale) and the popularity a breakout needs.
BREAKOUT_SCORE = 90.0
BREAKOUT_POPULARITY = 50.0
CLIMBING_SCORE = 55.0
FADING_SCORE = 45.0

# Direction symbols shown on the leaderboard, by trend_direction.
GLYPHS = {"rising": "↑", "falling": "↓", "stable": "→", "new": "★"}
UNKNOWN_GLYPH = "?"


def trend_direction(p: Column, q: Column) -> Column:
    """new / rising / falling / stable from today's p and yesterday's q."""
    return (F.when(q.isNull(), F.lit("new"))
            .when(p > q * F.lit(RISE_FACTOR), F.lit("rising"))
            .when(p < q * F.lit(FALL_FACTOR), F.lit("falling"))
            .otherwise(F.lit("stable")))


def velocity_label(score: Column, popularity: Column) -> Column:
    return (F.when((score >= F.lit(BREAKOUT_SCORE)) & (popularity > F.lit(BREAKOUT_POPULARITY)),
                   F.lit("breakout"))
            .when(score >= F.lit(CLIMBING_SCORE), F.lit("climbing"))
            .when(score <= F.lit(FADING_SCORE), F.lit("fading"))
            .otherwise(F.lit("steady")))


def glyph(direction: Column) -> Column:
    out = None
    for name, symbol in GLYPHS.items():
        out = (F.when(direction == F.lit(name), F.lit(symbol)) if out is None
               else out.when(direction == F.lit(name), F.lit(symbol)))
    return out.otherwise(F.lit(UNKNOWN_GLYPH))


def decade_label(decade: Column) -> Column:
    return F.concat(decade.cast("string"), F.lit("s"))
