"""Column expressions for click-event payloads: JSON checks, numbers and event times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict JSON: no single quotes, no NaN/Infinity literals, no leading zeros.
JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
}

# A number written as text: optional sign, digits with an optional fraction, exponent.
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Epoch milliseconds as text: an optional '-' and ASCII digits.
EPOCH_MS_TEXT = r"^-?[0-9]+\z"

# English day and month abbreviations of date text such as 'Mon May 04 00:00:07 UTC 2026'.
DAY_NAMES = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
DATE_TEXT_FORMAT = "EEE MMM dd HH:mm:ss 'UTC' yyyy"
DATE_TEXT = (
    r"^(" + "|".join(DAY_NAMES) + r") (" + "|".join(MONTH_NAMES) + r") "
    r"([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) (UTC|GMT) ([0-9]{4})\z"
)

# Largest |epoch ms| whose microseconds still fit a Spark timestamp.
MAX_EPOCH_MS = 9_223_372_036_854_775


def json_fields(text: Column) -> Column:
    """The top-level fields of a JSON object as ``map<string,string>``, else NULL.

    String values come back unescaped; numbers, booleans and nested values come back as
    their JSON text; JSON null comes back as a NULL value under a present key. Text that
    is not exactly one object (arrays, scalars, truncated or trailing text) gives NULL.
    """
    body = F.regexp_replace(text, r"^[ \t\r\n]+|[ \t\r\n]+\z", "")
    # The parser ignores what follows a complete value, so the text is parsed as the only element
    # of a list. Text with a "]" could close that list itself and must also fit inside an object.
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>", JSON_OPTIONS)
    held = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "struct<v:string>", JSON_OPTIONS)
    closed = ~body.contains("]") | held["v"].isNotNull()
    only = F.transform(F.array(listed), lambda items: F.when(F.size(items) == 1, F.get(items, F.lit(0))))
    return F.when(body.startswith("{") & body.endswith("}") & closed, F.get(only, F.lit(0)))


def number_or_null(text: Column) -> Column:
    """``text`` read as a double when it is plain number text, else NULL."""
    return F.when(text.rlike(NUMBER_TEXT), text.try_cast("double"))


def epoch_ms_or_null(text: Column) -> Column:
    """Epoch milliseconds from ``text`` when it is '-'? digits that fit a bigint."""
    return F.when(text.rlike(EPOCH_MS_TEXT), text.try_cast("bigint"))


def floor_epoch_ms(ts: Column) -> Column:
    """A timestamp as whole epoch milliseconds, rounded down (also before 1970)."""
    return F.unix_millis(ts)


def date_text(ts: Column) -> Column:
    """A timestamp as UTC date text like 'Mon May 04 00:00:07 UTC 2026' (session in UTC)."""
    return F.date_format(ts, DATE_TEXT_FORMAT)


def parse_date_text_utc(text: Column) -> Column:
    """The instant of UTC/GMT date text of exactly the expected form, else NULL."""
    def part(i: int) -> Column:
        return F.regexp_extract(text, DATE_TEXT, i)

    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), part(2)).cast("int")
    ts = F.try_make_timestamp(
        part(8).cast("int"),
        month,
        part(3).cast("int"),
        part(4).cast("int"),
        part(5).cast("int"),
        part(6).cast("decimal(16,6)"),
        F.lit("UTC"),
    )
    return F.when(text.rlike(DATE_TEXT), ts)
