"""Lenient coercion of JSON values held as Variant.

Track records come from producers that disagree on types: numbers written as
strings, flags written as integers, nulls where text belongs.  The jobs never
reject such values; they coerce them the way a lenient JSON tree reader does:

========================  ================  ==============  ==================
JSON value                as text           as double       as flag
========================  ================  ==============  ==================
absent                    ``''``            ``0.0``         false
null                      ``'null'``        ``0.0``         false
integer                   its digits        its value       true unless 0
fraction                  its decimal text  its value       false
true / false              ``'true'`` ...    1.0 / 0.0       its value
string                    itself            parsed or 0.0   only ``'true'``
object or array           ``''``            ``0.0``         false
========================  ================  ==============  ==================

All of it is built from Spark's Variant built-ins, so it runs inside
whole-stage code generation with no Python in the row path.  ``schema_of_variant``
tells the JSON kinds apart because a cast alone cannot: Spark would cast the
string ``"yes"`` and the fraction ``1.5`` to true, and an object to its text.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_DUPLICATE_KEYS = "spark.sql.variant.allowDuplicateKeys"


@contextmanager
def duplicate_keys_last_wins(spark: SparkSession):
    """Parse JSON objects with a repeated key as a tree reader does, keeping the
    last value, instead of rejecting them: a repeated key is still valid JSON.

    Spark fixes this choice when a plan is analyzed, so it is switched on only
    while the parsing plan is built and the session's own setting is restored."""
    before = spark.conf.get(_DUPLICATE_KEYS, None)
    spark.conf.set(_DUPLICATE_KEYS, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_DUPLICATE_KEYS)
        else:
            spark.conf.set(_DUPLICATE_KEYS, before)



def parsed_whole(df: DataFrame, text: str, name: str, strict: bool = False) -> DataFrame:
    """``df`` with the JSON value in ``text`` as Variant column ``name``: NULL, or an error if
    ``strict``, when ``text`` is anything but one JSON value.

    Spark's parser stops after the first value and ignores what follows.  Parsed as the first
    of two elements, before a hash of the text, a value is accepted only if nothing follows it."""
    mark = F.xxhash64(text)
    both = F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit(","), mark.cast("string"), F.lit("]")))
    with duplicate_keys_last_wins(df.sparkSession):
        staged = df.select("*", both.alias("_both"))
    alone = F.try_variant_get("_both", "$[1]", "bigint").eqNullSafe(mark) & F.variant_get("_both", "$[2]", "variant").isNull()
    value = F.when(alone, F.variant_get("_both", "$[0]", "variant"))
    if strict:
        value = value.when(F.col(text).isNotNull(), F.raise_error(F.concat(F.lit("not a JSON value: "), F.col(text))).cast("variant"))
    return staged.select(*df.columns, value.alias(name))


_INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
# Integers beyond 64 bits, which are never 0.
_LONG_INTEGER = r"^DECIMAL\((19|[23]\d),0\)$"


def member(v: Column, key: str) -> Column:
    """The value under ``key`` of a Variant object: SQL NULL when the key is absent
    (or ``v`` is not an object), a Variant null when the key holds JSON null."""
    return F.variant_get(v, f"$['{key}']", "variant")


def kind(v: Column) -> Column:
    """Spark's name for the JSON kind of ``v``: BIGINT, DECIMAL(p,s), DOUBLE,
    STRING, BOOLEAN, VOID (JSON null), OBJECT<...> or ARRAY<...>."""
    return F.schema_of_variant(v)


def is_container(v: Column, k: Column | None = None) -> Column:
    prefix = F.substring(kind(v) if k is None else k, 1, 5)
    return prefix.isin("OBJEC", "ARRAY")


def as_text(v: Column, k: Column | None = None) -> Column:
    """Coerce to text; see the module table.  ``k`` may pass ``kind(v)`` computed once
    beforehand, so a caller can evaluate it a single time per value."""
    k = kind(v) if k is None else k
    return (
        F.when(v.isNull(), F.lit(""))
        .when(k == "STRING", F.variant_get(v, "$", "string"))
        .when(k == "VOID", F.lit("null"))
        .when(is_container(v, k), F.lit(""))
        .otherwise(F.variant_get(v, "$", "string"))
    )


# From the last match to the next number of a JSON text; strings on the way are passed over whole.
_NEXT_NUMBER = r'\G((?:[^"0-9-]|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def numbers_as_text(text: str) -> Column:
    """The JSON in column ``text`` with every number as a string of its own characters.

    A Variant keeps the value of ``1.0`` or ``1e3``, not how it was written.  This parses the text
    again, so it belongs in branches for such numbers, in a plan built under
    :func:`duplicate_keys_last_wins`."""
    return F.try_parse_json(F.regexp_replace(text, _NEXT_NUMBER, '$1"$2"'))


def as_written(v: Column, k: Column, written: Column) -> Column:
    """Coerce to text, a fraction as its JSON has it; ``written`` is the same value from :func:`numbers_as_text`."""
    return F.when(F.substring(k, 1, 3).isin("DEC", "DOU", "FLO"), as_text(written)).otherwise(as_text(v, k))


def as_double(v: Column, k: Column | None = None) -> Column:
    """Coerce to double; a string counts only when it reads as a number."""
    return F.coalesce(F.try_variant_get(v, "$", "double"), F.lit(0.0))


def as_flag(v: Column, k: Column | None = None, written: Column | None = None) -> Column:
    """Coerce to boolean: true, a nonzero integer, or exactly the string 'true'.

    An integer of more than 38 digits is a double to a Variant; ``written``, the same value from
    :func:`numbers_as_text`, tells it from a fraction."""
    k = kind(v) if k is None else k
    return F.coalesce(
        F.when(k == "BOOLEAN", F.variant_get(v, "$", "boolean"))
        .when(k.isin(_INTEGER_KINDS), F.variant_get(v, "$", "bigint") != 0)
        .when(k.rlike(_LONG_INTEGER), F.lit(True))
        .when(k == "STRING", F.variant_get(v, "$", "string") == "true")
        .when(k == "DOUBLE", F.lit(False) if written is None else as_text(written).rlike("^-?[1-9][0-9]*$"))
        .otherwise(F.lit(False)),
        F.lit(False),
    )


def _names(arr: Column) -> Column:
    """The values under ``name`` of the elements that have one, each looked up once."""
    elems = F.coalesce(F.try_variant_get(arr, "$", "array<variant>"), F.array().cast("array<variant>"))
    return F.filter(F.transform(elems, lambda e: member(e, "name")), lambda name: name.isNotNull())


def named_elements(arr: Column, written: Column) -> Column:
    """Names of the elements of a Variant array that carry a ``name`` key, in order,
    each coerced to text, as ``array<struct<name: string>>``.  Elements that are not
    objects, or have no ``name`` key, add nothing.  A missing or non-array value
    gives an empty list.  ``written`` is the same array from :func:`numbers_as_text`,
    read only for names that are fractions."""

    def text(name: Column, i: Column) -> Column:
        # Most names are strings, and a lambda finds the kind anew for each test of it.
        return F.when(kind(name) == "STRING", F.variant_get(name, "$", "string")).otherwise(
            as_written(name, kind(name), F.get(_names(written), i)))

    return F.transform(_names(arr), lambda name, i: F.struct(text(name, i).alias("name")))
