"""Built-in column expressions used across the operators.

All of them are JVM-side Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptally.schema import EVENT_TYPES, METRIC_OF_TYPE

MICROS_PER_SECOND = 1_000_000


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_text(c: Column | str) -> Column:
    """Bytes taken as text, byte for byte.

    A cast keeps every byte: nothing is trimmed, folded or normalised, and
    bytes that are not valid UTF-8 are kept rather than replaced or rejected.
    NULL stays NULL.
    """
    return col_of(c).cast("string")


def as_utf8(c: Column | str) -> Column:
    """Text as its UTF-8 bytes; the inverse of :func:`as_text`."""
    return col_of(c).cast("binary")


def is_known_type(c: Column | str, event_types=EVENT_TYPES) -> Column:
    """True only for an exact, case- and space-sensitive known type name."""
    return col_of(c).isin(*event_types)


def metric_of(c: Column | str, metrics: Mapping[str, str] = METRIC_OF_TYPE) -> Column:
    """Dashboard metric of an event type; NULL for any other type."""
    c = col_of(c)
    expr = None
    for event_type, metric in metrics.items():
        expr = (F.when if expr is None else expr.when)(c == F.lit(event_type), F.lit(metric))
    return expr


def metric_label(c: Column | str) -> Column:
    """Display name of a metric: its first letter upper case (``cart`` -> ``Cart``)."""
    c = col_of(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.substring(c, 2, 1 << 20))


def metric_title(c: Column | str) -> Column:
    """Chart title of a metric (``cart`` -> ``Cart Events``)."""
    return F.concat(metric_label(c), F.lit(" Events"))


def utc_clock_label(ts: Column | str) -> Column:
    """Time of day of a timestamp as ``HH:mm:ss`` in UTC, whatever the session zone."""
    secs = F.pmod(F.unix_seconds(col_of(ts)), F.lit(86_400))
    return F.format_string(
        "%02d:%02d:%02d",
        (secs / 3600).cast("int"),
        ((secs / 60).cast("int") % 60),
        (secs % 60).cast("int"),
    )


def clock_label(ts: Column | str, pattern: str = "HH:mm:ss", zone: str = "UTC") -> Column:
    """A timestamp's wall-clock time in ``zone``, formatted with a datetime ``pattern``.

    The instant is shifted to the zone's wall clock and back by the session
    zone, so the label does not depend on the session's time zone.
    """
    wall = F.to_utc_timestamp(F.from_utc_timestamp(col_of(ts), zone), F.current_timezone())
    return F.date_format(wall, pattern)


def epoch_micros(ts: Column | str) -> Column:
    return F.unix_micros(col_of(ts))


def from_epoch_micros(us: Column | str) -> Column:
    return F.timestamp_micros(col_of(us))


def first_sample_at_or_after(t_us: Column, start_us: Column, step_us: Column | int) -> Column:
    """Index k of the first sample ``start + k * step`` at or after ``t``.

    Earlier history falls into sample 0, so a cumulative series sees it from
    its first point on.
    """
    step = step_us if isinstance(step_us, Column) else F.lit(step_us)
    delta = t_us - start_us
    return F.when(delta <= 0, F.lit(0)).otherwise(F.floor((delta + step - 1) / step)).cast("long")


def summary_json(viewed: Column | str, cart: Column | str, purchased: Column | str) -> Column:
    """The dashboard's response document: the three counters as one JSON object.

    Keys are written in sorted order, numbers unquoted and without spaces,
    for example ``{"cart_count":0,"purchased_count":1,"viewed_count":3}``.
    """
    return F.to_json(
        F.struct(
            col_of(cart).alias("cart_count"),
            col_of(purchased).alias("purchased_count"),
            col_of(viewed).alias("viewed_count"),
        )
    )
