"""Calendar parts and labels taken from a wall-clock timestamp."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted wall-clock formats of an invoice time in landing files, each as a
# regular expression with six groups (year, month, day, hour, minute, second)
# in the order given by the tuple that follows it.
TIMESTAMP_PATTERNS = {
    "yyyy-MM-dd HH:mm:ss": (r"^(\d{4})-(\d{1,2})-(\d{1,2})[ T](\d{1,2}):(\d{2})(?::(\d{2}))?$",
                            (1, 2, 3, 4, 5, 6)),
    "MM/dd/yyyy HH:mm": (r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})(?::(\d{2}))?$",
                         (3, 1, 2, 4, 5, 6)),
}


def parse_wall_clock(text: Column, formats: tuple[str, ...] = tuple(TIMESTAMP_PATTERNS)) -> Column:
    """Parse text into ``timestamp_ntz`` trying each known format in turn.

    The parts are read with regular expressions and assembled with
    ``try_make_timestamp_ntz``, so the result is the written wall clock in
    every session time zone, and an impossible date gives null instead of
    failing the job.  Times that a plain cast reads alike skip that longer way.
    """
    s = F.trim(text)
    plain = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
    parsed = [F.when(s.rlike(plain), s.try_cast("timestamp_ntz"))] if "yyyy-MM-dd HH:mm:ss" in formats else []
    for fmt in formats:
        pattern, order = TIMESTAMP_PATTERNS[fmt]
        parts = [F.regexp_extract(s, pattern, g) for g in order]
        sec = F.when(parts[5] == "", F.lit("0")).otherwise(parts[5])
        ints = [p.try_cast("int") for p in parts[:5]] + [sec.try_cast("int")]
        parsed.append(F.when(s.rlike(pattern), F.call_function("try_make_timestamp_ntz", *ints)))
    return F.coalesce(*parsed)


def date_parts(ts: Column) -> dict[str, Column]:
    """Year, month, day, hour and weekday (1 = Sunday) of a timestamp."""
    return {
        "invoice_year": F.year(ts),
        "invoice_month": F.month(ts),
        "invoice_day": F.dayofmonth(ts),
        "invoice_hour": F.hour(ts),
        "day_of_week": F.dayofweek(ts),
    }


def day_labels(day: Column) -> dict[str, Column]:
    """Weekday number (1 = Sunday), English weekday name, month and year."""
    return {
        "day_of_week": F.dayofweek(day),
        "day_name": F.date_format(day, "EEEE"),
        "month": F.month(day),
        "year": F.year(day),
    }
