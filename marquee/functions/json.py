"""JSON payload helpers.

Payloads are parsed once each with ``from_json`` against a declared schema
whose scalars are text and whose type-sensitive fields are variants, with a
corrupt-record column that marks bodies that are not well-formed JSON objects.
Each is parsed as the only element of an array, so that text after the object,
which the parser would otherwise leave unread, makes it malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from marquee import schemas

_PARSE_OPTIONS = {"columnNameOfCorruptRecord": schemas.CORRUPT_RECORD}


def parse(text: Column, schema: str) -> Column:
    """Parse JSON text into ``schema``; malformed or non-object text gives null or sets the corrupt column.

    Lets the session's variants take repeated keys, of which the last one counts.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    one = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<struct<{schema}>>", _PARSE_OPTIONS)
    # The lambda names the parsed array, so that it is computed once.
    return F.get(F.transform(F.array(one), lambda found: F.when(F.size(found) == 1, F.get(found, F.lit(0)))), F.lit(0))


def is_object(parsed: Column) -> Column:
    """True when the parsed text was a well-formed JSON object."""
    return parsed.isNotNull() & parsed.getField(schemas.CORRUPT_RECORD).isNull()


def variant_int(v: Column) -> Column:
    """A variant holding a JSON integer (within int range) as int; null for any other JSON type."""
    return F.when(F.schema_of_variant(v) == F.lit("BIGINT"), F.try_variant_get(v, "$", "int"))


def variant_text(v: Column) -> Column:
    """A variant as text; null for SQL null or JSON null."""
    return F.try_variant_get(v, "$", "string")


def json_text_or_empty_array(v: Column) -> Column:
    """A variant field as JSON text: '[]' if the key was absent, 'null' if it was null."""
    return F.when(v.isNull(), F.lit("[]")).otherwise(F.to_json(v))


def first_or_fallback(first: Column, second: Column) -> Column:
    """The first value unless it is null or empty, else the second one as it is."""
    return F.when(first.isNull() | (first == F.lit("")), second).otherwise(first)


def as_long(text: Column) -> Column:
    """A whole number however it is written (150, 150.0, 1.5e2); null for others."""
    number = text.try_cast("decimal(38,6)")
    return F.coalesce(text.try_cast("bigint"), F.when(number == F.floor(number), number.try_cast("bigint")))


def as_int(text: Column) -> Column:
    return as_long(text).try_cast("int")


def as_double(text: Column) -> Column:
    return text.try_cast("double")


def nan_to_null(x: Column) -> Column:
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def tag_names(tags_json: Column) -> Column:
    """Names of a JSON tag array, joined with '|'.

    Keeps array order and repeats, skips null and empty names; a lone object is
    a one-element array. The result is '' for null, 'null', '[]', text that is
    not JSON, or an array holding an element that is not an object. A numeric
    name is kept as its decimal text and a name holding '|' is not escaped.
    """
    tags = F.from_json(tags_json, schemas.NAMED_TAGS)
    names = F.filter(F.transform(tags, lambda t: t["name"]),
                     lambda n: n.isNotNull() & (n != F.lit("")))
    has_non_object = F.exists(tags, lambda t: t.isNull())
    return F.when(tags.isNull() | has_non_object, F.lit("")).otherwise(
        F.array_join(names, "|"))


# Numeric record fields whose non-finite values the JSON text must keep as numbers.
_NUMERIC_RECORD_FIELDS = ("popularity", "vote_average", "vote_count")


def element_text(element: Column) -> Column:
    """The JSON text of an array's element that was parsed as text.

    Parsing quotes NaN and Infinity in a record's numbers, strips the quotes of
    a string and makes null of a null; this undoes all three. A string that
    reads like a number, true or false can't be told from one and stays as it is.
    """
    record = element
    for field in _NUMERIC_RECORD_FIELDS:
        record = F.regexp_replace(record, f'"{field}":"(NaN|-?Infinity)"', f'"{field}":$1')
    quoted = F.regexp_extract(F.to_json(F.array(element)), r"(?s)^\[(.*)\]$", 1)
    return (F.when(element.isNull(), F.lit("null"))
            .when(element.rlike(r"^[{\[]"), record)
            .when(element.rlike(r"^(-?[0-9][0-9.eE+-]*|true|false|NaN|-?Infinity)$"), element)
            .otherwise(quoted))
