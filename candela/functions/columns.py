"""Scalar column expressions.

All of these are compositions of built-in Spark functions, so they stay inside
whole-stage code generation and behave the same with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Exact ISO day text: four-digit year, two-digit month and day. There is no year 0.
ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Command day text: four-digit year, one- or two-digit month and day, with
# either dashes or slashes (not mixed).
COMMAND_DAY_PATTERN = r"^(?!0000)[0-9]{4}(-[0-9]{1,2}-[0-9]{1,2}|/[0-9]{1,2}/[0-9]{1,2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_time(c: Column | str) -> Column:
    """A timestamp as UTC wall-clock time without a zone, whatever the session's time zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(c)), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def nan_to_null(c: Column | str) -> Column:
    """A double with NaN replaced by NULL (NaN sorts above every number in Spark)."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def strict_iso_date(c: Column | str) -> Column:
    """The date named by text that is exactly ``yyyy-MM-dd`` and a real day, else NULL."""
    # A cast knows no lenient mode that would roll 2024-02-30 over into March.
    return F.when(_col(c).rlike(ISO_DATE_PATTERN), _col(c).try_cast("date"))


def command_day(c: Column | str) -> Column:
    """The day named by ``y-M-d`` or ``y/M/d`` text, else NULL.

    ``2024-08-19``, ``2024-8-19`` and ``2024/08/19`` name the same day;
    ``2024-02-30``, padded or mixed-separator text names none.
    """
    return F.when(_col(c).rlike(COMMAND_DAY_PATTERN), F.translate(c, "/", "-").try_cast("date"))


def volume_to_long(c: Column | str) -> Column:
    """A volume given as JSON number text (``123`` or ``123.0``) as a long.

    Integral text converts exactly; fractional or exponent text goes through a
    double. NaN, infinities and out-of-range numbers become NULL.
    """
    c = _col(c)
    return F.coalesce(
        c.try_cast("bigint"),
        F.when(~F.isnan(c.try_cast("double")), c.try_cast("double").try_cast("bigint")),
    )


def date_parts(date_col: Column | str) -> list[Column]:
    """Zero-padded ``year``, ``month``, ``day`` strings of a date; NULL with it."""
    d = _col(date_col)
    return [
        F.date_format(d, "yyyy").alias("year"),
        F.date_format(d, "MM").alias("month"),
        F.date_format(d, "dd").alias("day"),
    ]


def _whole_json(c: Column | str, kind: T.DataType) -> Column:
    """``(value, end)`` of a text read as one JSON value of ``kind``; ``end`` is 1 when nothing follows the value."""
    wrapped = F.concat(F.lit('{"value":'), _col(c), F.lit(',"end":1}'))
    return F.from_json(wrapped, T.StructType([T.StructField("value", kind), T.StructField("end", T.IntegerType())]))


def _one_value(c: Column | str, closing: str) -> Column:
    """Whether a text that ``_whole_json`` could read is a single value: ``{},"b":{}`` passes there as a further field.

    It is when its first ``closing`` bracket is its last character, as in any
    flat object. Other texts are put in a list, which must then hold them alone.
    """
    flat = F.instr(_col(c), closing) == F.char_length(_col(c))
    listed = F.concat(F.lit("["), _col(c), F.lit(",1]"))
    # Counting skips over the values but knows no NaN; only texts that hold one are parsed.
    return flat | (F.coalesce(F.json_array_length(listed), F.size(F.from_json(listed, T.ArrayType(T.StringType())))) == 2)


def parse_json_object(c: Column | str, schema: T.StructType) -> Column:
    """Text parsed as one JSON object with ``schema``; NULL when it is not one.

    NULL, empty, truncated or plain text, a JSON ``null``, numbers, strings,
    arrays and an object followed by anything else give NULL; ``{}`` gives a
    struct of NULLs. Every field is read as text and then converted, so a field
    of the wrong type is NULL and leaves the others alone. NaN and Infinity are
    accepted as numbers. Unknown fields are ignored, missing ones are NULL.
    """
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields] or [T.StructField("_", T.StringType())])

    def converted(field: T.StructField, text: Column) -> Column:
        if isinstance(field.dataType, T.StringType):
            return text.alias(field.name)
        return F.btrim(text, F.lit('"')).try_cast(field.dataType).alias(field.name)

    def checked(r: Column) -> Column:
        fields = [converted(f, r["value"][f.name]) for f in schema.fields] or [r["value"]["_"].alias("_")]
        return F.when((r["end"] == 1) & r["value"].isNotNull() & _one_value(c, "}"), F.struct(*fields))

    # The array binds the parsed value once for all fields.
    return F.get(F.transform(F.array(_whole_json(c, texts)), checked), F.lit(0))


def json_array_elements(c: Column | str) -> Column:
    """The elements, as JSON text, of a text that is one JSON array; NULL for any other text."""
    whole = F.transform(
        F.array(_whole_json(c, T.ArrayType(T.StringType()))), lambda r: F.when((r["end"] == 1) & _one_value(c, "]"), r["value"])
    )
    return F.get(whole, F.lit(0))


def with_date_parts(df, date_col: str = "date"):
    """``df`` with zero-padded ``year``, ``month``, ``day`` columns from ``date_col``."""
    return df.select("*", *date_parts(date_col))


def is_json_object(c: Column | str) -> Column:
    """True when the text parses as one JSON object (``{}`` included)."""
    return parse_json_object(c, T.StructType([])).isNotNull()
