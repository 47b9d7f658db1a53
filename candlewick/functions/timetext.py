"""Time parsing and formatting that never depend on the session time zone.

Event times arrive as ISO-8601 text inside payloads. ``iso_instant`` accepts
exactly ``yyyy-MM-ddTHH:mm:ss``, an optional ``.`` with 1 to 6 fraction
digits, and an optional ``Z`` or ``+HH:MM`` / ``-HH:MM`` offset, naming a real
date and time; text without a zone is read as UTC. Anything else gives null,
so callers can fall back to the broker time. Spark's own ``to_timestamp`` is
looser (it takes ``2026`` alone, or a bare time with today's date), hence the
explicit rule.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

ISO_INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)
_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_SECOND = 1_000_000


def iso_instant(text: Column) -> Column:
    """The instant an ISO-8601 text names, as a timestamp; null when unreadable.

    One regular expression validates the layout; every part then sits at a
    fixed position (the fraction between position 20 and an optional zone of
    one or six characters at the end), so no further regex runs.
    """
    n = F.length(text)
    ends_z = text.endswith("Z")
    has_offset = (n >= 25) & F.substring(text, -6, 1).isin("+", "-")
    zone_len = F.when(ends_z, F.lit(1)).when(has_offset, F.lit(6)).otherwise(F.lit(0))
    has_frac = F.substring(text, 20, 1) == F.lit(".")
    frac = F.when(has_frac, text.substr(F.lit(21), n - F.lit(20) - zone_len)).otherwise(F.lit(""))
    seconds = F.concat(
        F.substring(text, 18, 2), F.lit("."), F.rpad(frac, 6, "0")
    ).try_cast("decimal(8,6)")
    local = F.try_make_timestamp(
        F.substring(text, 1, 4).cast("int"),
        F.substring(text, 6, 2).cast("int"),
        F.substring(text, 9, 2).cast("int"),
        F.substring(text, 12, 2).cast("int"),
        F.substring(text, 15, 2).cast("int"),
        seconds,
        F.lit("UTC"),
    )
    off_h = F.substring(text, -5, 2).cast("int")
    off_m = F.substring(text, -2, 2).cast("int")
    off_minutes = F.when(has_offset, off_h * 60 + off_m).otherwise(F.lit(0))
    sign = F.when(F.substring(text, -6, 1) == F.lit("-"), F.lit(-1)).otherwise(F.lit(1))
    offset_ok = ~has_offset | ((off_m <= 59) & (off_minutes < 24 * 60))
    readable = (
        text.rlike(ISO_INSTANT_PATTERN)
        & (F.substring(text, 18, 2).cast("int") <= 59)
        & offset_ok
    )
    shifted = F.timestamp_micros(
        F.unix_micros(local) - sign * off_minutes.cast("long") * F.lit(60 * _MICROS_PER_SECOND)
    )
    return F.when(readable, shifted)


def epoch_micros(ts: Column) -> Column:
    """Microseconds since the Unix epoch."""
    return F.unix_micros(ts)


def _time_of_day_micros(ts: Column) -> Column:
    return F.pmod(F.unix_micros(ts), F.lit(_MICROS_PER_DAY))


def utc_hms(ts: Column) -> Column:
    """``HH:mm:ss`` of the UTC time of day, fractions truncated."""
    sod = (_time_of_day_micros(ts) / F.lit(_MICROS_PER_SECOND)).cast("long")
    return F.when(ts.isNotNull(), F.format_string(
        "%02d:%02d:%02d",
        (sod / 3600).cast("int"),
        ((sod % 3600) / 60).cast("int"),
        (sod % 60).cast("int"),
    ))


def window_label(start: Column, end: Column) -> Column:
    """A window as ``HH:mm:ss-HH:mm:ss`` in UTC, without a date."""
    return F.concat(utc_hms(start), F.lit("-"), utc_hms(end))


def utc_iso_text(ts: Column) -> Column:
    """ISO-8601 UTC text as Python's ``isoformat`` writes it.

    ``2026-03-09T00:05:32.981601+00:00``, or without the fraction when the
    microseconds are zero.
    """
    us = F.unix_micros(ts)
    sod = _time_of_day_micros(ts)
    day = ((us - sod) / F.lit(_MICROS_PER_DAY)).cast("int")
    date_text = F.date_format(F.date_from_unix_date(day), "yyyy-MM-dd")
    frac = F.pmod(us, F.lit(_MICROS_PER_SECOND))
    secs = (sod / F.lit(_MICROS_PER_SECOND)).cast("long")
    hms = F.format_string(
        "%02d:%02d:%02d",
        (secs / 3600).cast("int"), ((secs % 3600) / 60).cast("int"), (secs % 60).cast("int"),
    )
    frac_text = F.when(frac != 0, F.format_string(".%06d", frac)).otherwise(F.lit(""))
    return F.when(
        ts.isNotNull(),
        F.concat(date_text, F.lit("T"), hms, frac_text, F.lit("+00:00")),
    )
