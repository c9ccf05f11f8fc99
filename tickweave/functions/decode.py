"""Decoding of tick and result messages, as native Spark expressions.

Tick messages (trade and exchange-rate topics) are decoded leniently: an
unusable measure becomes null and a message without a usable time is
dropped, never failing the job.  Result messages (the enriched topic) are
decoded strictly: any malformed record fails the job.

Rules for a tick message ``{"timez": ..., "<measure>": ...}``:

* the value is UTF-8 JSON text and must be an object (surrounding white
  space allowed); otherwise the record is dropped (``not_object``);
* ``timez`` is epoch milliseconds, written as a JSON integer or as a string
  of optionally signed decimal digits, within years 1 to 9999.  Missing or
  null drops the record (``no_time``); a fraction (even ``.0``), exponent
  form, other text or an out-of-range value drops it too (``bad_time``);
* the measure is a JSON number, or a string holding a number in JSON
  syntax, read as a double; null, missing, NaN, infinities and other text
  give null;
* field names are case-sensitive; other fields and field order don't matter.

Implementation: one ``from_json`` call reads both fields as strings.  Spark's
JSON reader hands back the literal digits of an integer token, a normalised
``1.5E12``-style text for a fractional token, the content of a string token,
and a quoted ``"NaN"`` for non-numeric tokens, so the rules above become
regular-expression checks plus ``try_cast`` on the JVM side.  Plain messages,
which are nearly all, are told by a regular expression and need no JSON reader
(see :func:`not_plain`).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"
END = "_end"
JSON_SPACE = " \t\n\r\x0b\x0c"

# Epoch milliseconds of 0001-01-01T00:00:00.000Z and 9999-12-31T23:59:59.999Z:
# the range of instants a tick time may take.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999

# A time field: optionally signed decimal digits, nothing else.
TIME_DIGITS = r"^[+-]?[0-9]+$"
# A number in JSON syntax (RFC 8259 section 6).
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# Numbers of a plain message: no sign, no exponent, and so few digits that they are in range.
PLAIN_TIME = r"(?:0|[1-9][0-9]{0,13})"
PLAIN_NUMBER = r"(?:0|[1-9][0-9]{0,17})(?:\.[0-9]{1,18})?"
# Reasons a tick record is dropped, in the order they are checked.
NOT_OBJECT = "not_object"
NO_TIME = "no_time"
BAD_TIME = "bad_time"

INF = float("inf")


def text_of(value: Column) -> Column:
    """Message bytes as UTF-8 text (strings pass through)."""
    return value.cast("string")


def closed(text: Column) -> Column:
    """``text`` as the first of two array elements.

    A JSON reader stops after the first complete value and ignores what follows.
    Only if the text is exactly one value does the second element come out, which
    holds the text's hash, so that no text can bring it along.
    """
    return F.concat(F.lit("["), text, F.lit(f',{{"{END}":"'), end_mark(text), F.lit('"}]'))


def end_mark(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def json_fields(text: Column, fields: list[str]) -> Column:
    """Parse ``text`` as a JSON object, returning the raw text of ``fields``.

    Null if the text is not JSON, not an object or more than one value.
    """
    schema = T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in (*fields, END)]))
    parsed = F.from_json(closed(text), schema, {"allowSingleQuotes": "false"})
    single = (F.size(parsed) == 2) & (F.get(parsed, F.lit(1))[END] == end_mark(text))
    return F.when(single, F.get(parsed, F.lit(0)))


def epoch_millis(raw: Column) -> Column:
    """Epoch milliseconds from the raw text of a time field, or null."""
    ms = F.when(raw.rlike(TIME_DIGITS), raw.try_cast("bigint"))
    return F.when(ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS), ms)


def json_double(raw: Column) -> Column:
    """A finite double from the raw text of a measure field, or null."""
    x = F.when(raw.rlike(JSON_NUMBER), raw.try_cast("double"))
    return F.when(F.abs(x) < F.lit(INF), x)


def plain_field(name: str, number: str) -> str:
    """Regular expression of a field in a plain tick message; its group is the number."""
    return f'"{re.escape(name)}": ?({number})'


def not_plain(text: Column, measure: str) -> Column:
    """``text`` if it takes a JSON reader to tell what it holds, null for a plain tick message.

    Nearly every message is plain: just the two fields, with numbers that need no check.
    Reading these with :func:`plain_millis` and :func:`plain_double` takes a fraction of
    the time of a JSON reader and gives the same.
    """
    time, number = plain_field("timez", PLAIN_TIME), plain_field(measure, PLAIN_NUMBER)
    return F.when(~text.rlike(rf"\A\{{(?:{time}, ?{number}|{number}, ?{time})\}}\z"), text)


def plain_millis(text: Column) -> Column:
    """Epoch milliseconds of a plain tick message."""
    return F.regexp_extract(text, plain_field("timez", PLAIN_TIME), 1).try_cast("bigint")


def plain_double(text: Column, measure: str) -> Column:
    """The measure of a plain tick message."""
    return F.regexp_extract(text, plain_field(measure, PLAIN_NUMBER), 1).try_cast("double")


def drop_reason(doc: Column, time_field: str = "timez") -> Column:
    """Why lenient decoding drops a record, or null when it keeps it."""
    raw = doc[time_field]
    return (
        F.when(doc.isNull(), F.lit(NOT_OBJECT))
        .when(raw.isNull(), F.lit(NO_TIME))
        .when(epoch_millis(raw).isNull(), F.lit(BAD_TIME))
    )


def normalized_key(key: Column) -> Column:
    """A series key (symbol or currency pair): UTF-8, trimmed, upper-cased."""
    return F.upper(F.btrim(key.cast("string"), F.lit(JSON_SPACE)))


def event_time(timez: Column) -> Column:
    """The instant of an epoch-millisecond time."""
    return F.timestamp_millis(timez)


# Strict result messages ---------------------------------------------------

RESULT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
RESULT_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
RESULT_SCHEMA = T.StructType(
    [
        T.StructField("window_start_ws", T.StringType()),
        T.StructField("avg_fx_rate", T.DoubleType()),
        T.StructField("avg_price", T.DoubleType()),
        T.StructField("result", T.DoubleType()),
        T.StructField(CORRUPT, T.StringType()),
    ]
)
RESULT_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    # A measure must be a JSON number: quoted numbers, NaN and infinities are errors.
    "allowNonNumericNumbers": "false",
}


def result_fields(value: Column) -> Column:
    """Parse an enriched-result message; malformed input sets ``_corrupt_record``."""
    return F.from_json(text_of(value), RESULT_SCHEMA, RESULT_OPTIONS)


def result_error(value: Column, doc: Column) -> Column:
    """Why a result message fails strict decoding, or null when it is valid."""
    text = text_of(value)
    raw_time = doc["window_start_ws"]
    bad_time = raw_time.isNotNull() & (
        ~raw_time.rlike(RESULT_TIME_TEXT) | F.try_to_timestamp(raw_time, F.lit(RESULT_TIME_FORMAT)).isNull()
    )
    return (
        F.when(doc.isNull() | doc[CORRUPT].isNotNull() | json_fields(text, []).isNull(), F.lit("not a JSON object of numbers"))
        .when(bad_time, F.lit("window_start_ws is not 'yyyy-MM-dd HH:mm:ss'"))
    )


def strict_window_start(value: Column, doc: Column) -> Column:
    """The window start of a valid result message; raises for an invalid one.

    Every decoded row carries this column, so the check runs for every
    record the scan reads, whatever later steps keep.
    """
    err = result_error(value, doc)
    return F.when(
        err.isNotNull(),
        F.raise_error(F.concat(F.lit("undecodable enriched record ("), err, F.lit("): "), F.coalesce(text_of(value), F.lit("null")))),
    ).otherwise(F.to_timestamp_ntz(doc["window_start_ws"], F.lit(RESULT_TIME_FORMAT)))
