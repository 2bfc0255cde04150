"""Column expressions used by the rules, the wire formats and the reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and work the same on tables and streams.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txwatch import schemas

# A JSON number, or a string holding a plain decimal number without spaces.
NUMBER_TEXT = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_amount(text: Column | str) -> Column:
    """Coerce a decoded field to double: a JSON number or numeric string gives
    its value, anything else (text, booleans, objects, null) gives null."""
    t = _col(text)
    return F.when(t.rlike(NUMBER_TEXT), t.cast("double"))


def usable_amount(amount: Column | str) -> Column:
    """True when an amount can take part in a rule: neither null nor NaN."""
    a = _col(amount)
    return a.isNotNull() & ~F.isnan(a)


def deviation(value: Column | str, mean: Column | str) -> Column:
    """Absolute distance of a value from a mean."""
    return F.abs(_col(value) - _col(mean))


def encode_json(*cols: Column | str) -> Column:
    """Serialise columns as one JSON object, keeping null fields as null."""
    return F.to_json(F.struct(*[_col(c) for c in cols]), {"ignoreNullFields": "false"})


def parse_wall_time(text: Column | str) -> Column:
    """Read zone-less ISO-8601 text, with or without a fraction, as TIMESTAMP_NTZ;
    text that is not a date-time gives null."""
    return _col(text).try_cast("timestamp_ntz")


def format_wall_time(ts: Column | str) -> Column:
    """Write a TIMESTAMP_NTZ as ISO-8601 text, with a dot and six digits only
    when the microseconds are not zero (the payload's wire form)."""
    # The cast to text involves no time zone, unlike date_format.
    text = _col(ts).cast("string")
    base = F.replace(F.substring(text, 1, 19), F.lit(" "), F.lit("T"))
    fraction = F.rpad(F.substring(text, 21, 6), 6, "0")
    return F.when(F.length(text) <= 19, base).otherwise(F.concat(base, F.lit("."), fraction))


def format_amount(x: Column | str) -> Column:
    """Two-decimal text: no grouping, minus sign when negative, rounded half
    to even from the exact double ('0.125' gives '0.12'); NaN gives 'nan'."""
    c = _col(x)
    text = F.call_function("format_number", c, F.lit("0.00"))
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(c), F.lit("nan"))
        .when(c == float("inf"), F.lit("inf"))
        .when(c == float("-inf"), F.lit("-inf"))
        .otherwise(text)
    )


def alarm_label(anomaly: Column | str, message: Column | str, default: str | None = "N/A") -> Column:
    """The alarm label of a message: anomaly, else message, else the default."""
    parts = [_col(anomaly), _col(message)]
    if default is not None:
        parts.append(F.lit(default))
    return F.coalesce(*parts)


def normalize_precision(x: Column | str, digits: int) -> Column:
    """Round half to even on the decimal value; null and NaN pass through."""
    c = _col(x)
    return F.when(F.isnan(c), c).otherwise(F.bround(c, digits))


def amount_band(amount: Column | str) -> Column:
    """'small' below 1, 'normal' up to 300, 'large' up to 10000, else 'very large';
    null for a null or NaN amount."""
    a = _col(amount)
    small, normal, large = schemas.BAND_EDGES
    return (
        F.when(~usable_amount(a), F.lit(None).cast("string"))
        .when(a < small, F.lit("small"))
        .when(a <= normal, F.lit("normal"))
        .when(a <= large, F.lit("large"))
        .otherwise(F.lit("very large"))
    )


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """A timestamp truncated to its UTC hour, whatever the session zone."""
    micros = F.unix_micros(_col(ts))
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(micros / hour) * hour)


def same_place(lat1, lon1, lat2, lon2) -> Column:
    """Exact coordinate equality where null equals null and differs from a number."""
    return _col(lat1).eqNullSafe(_col(lat2)) & _col(lon1).eqNullSafe(_col(lon2))


def great_circle_km(lat1, lon1, lat2, lon2) -> Column:
    """Distance in km between two places in degrees, on a sphere of radius 6371 km. The
    haversine form stays exact for small distances and across longitude 180."""
    lat1, lon1, lat2, lon2 = (F.radians(_col(c)) for c in (lat1, lon1, lat2, lon2))
    chord = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), 2)
    return F.asin(F.least(F.sqrt(chord), F.lit(1.0))) * (2 * 6371.0)
