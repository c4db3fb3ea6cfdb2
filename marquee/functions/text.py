"""Text rules for bulk files and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bulk tab-separated files write a missing value as these two characters.
TSV_NULL = "\\N"

# A plain decimal number: optional sign, digits with an optional fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
# A plain integer: optional sign and digits.
PLAIN_INTEGER = r"^[+-]?[0-9]+$"


def tsv_field(c: Column) -> Column:
    """A bulk-file field: '\\N' and '' become null, anything else is kept exactly."""
    return F.when((c == F.lit(TSV_NULL)) | (c == F.lit("")), F.lit(None).cast("string")).otherwise(c)


def plain_double(c: Column) -> Column:
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast("double"))


def plain_long(c: Column) -> Column:
    return F.when(c.rlike(PLAIN_INTEGER), c.try_cast("bigint"))


def leading_year(date_text: Column) -> Column:
    """Integer of the first four characters when all are ASCII digits, else null."""
    head = F.substring(date_text, 1, 4)
    return F.when(head.rlike(r"^[0-9]+\z"), head.cast("int"))


def key_text(*parts: Column) -> Column:
    """Key parts as text joined by '|': dates as yyyy-MM-dd, null as '\\N'."""
    return F.concat_ws("|", *[F.coalesce(p.cast("string"), F.lit(TSV_NULL)) for p in parts])
