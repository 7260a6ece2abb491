"""Date expressions: the order-date text formats, run dates and calendar months."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted order-date text: compact YYYYMMDD, ISO YYYY-MM-DD, or ISO followed by a
# space and HH:MM:SS. The time is dropped.
ORDER_DATE_PATTERN = r"^(\d{8}|\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?)\z"
# Run dates as users type them: YYYYMMDD or YYYY-MM-DD, no blanks, no time.
RUN_DATE_PATTERN = r"^(\d{8}|\d{4}-\d{2}-\d{2})\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _compact_date(text: Column) -> Column:
    """YYYYMMDD text as YYYY-MM-DD."""
    return F.concat_ws("-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2))


def try_parse_order_date(text) -> Column:
    """The date named by order-date text, or null when the text is null or malformed.

    Well-formed text must match one of the accepted layouts and name a real calendar
    date (so ``2025-02-30`` and ``20251341`` are malformed). The expression is kept short:
    queries repeat it in filters and columns, and Java does not compile very long methods.
    """
    text = _col(text)
    iso = F.when(F.length(text) == 8, _compact_date(text)).otherwise(F.substring(text, 1, 10))
    return F.when(text.rlike(ORDER_DATE_PATTERN), iso.try_cast("date"))


def is_malformed_order_date(text) -> Column:
    """True for non-null text that is not an accepted, real order date."""
    text = _col(text)
    return text.isNotNull() & try_parse_order_date(text).isNull()


def parse_order_date_strict(text, what: str = "order_date") -> Column:
    """Parse order-date text; malformed text fails the Spark job that evaluates it."""
    text = _col(text)
    parsed = try_parse_order_date(text)
    return F.when(text.isNull(), F.lit(None).cast("date")).when(parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit(f"malformed {what}: "), text)).cast("date"))


def try_parse_run_date(text) -> Column:
    """A run date typed as YYYYMMDD or YYYY-MM-DD naming a real date; otherwise null."""
    text = _col(text)
    return (F.when(~text.rlike(RUN_DATE_PATTERN), F.lit(None).cast("date"))
            .when(F.length(text) == 8, F.try_to_date(text, "yyyyMMdd"))
            .otherwise(F.try_to_date(text, "yyyy-MM-dd")))


def file_day(file_date) -> Column:
    """The day a daily file is named after (its ``file_date`` is YYYYMMDD)."""
    text = _col(file_date)
    return F.when(text.rlike(r"^\d{8}$"), _compact_date(text).try_cast("date"))


def names_file_day(order_date, file_date) -> Column:
    """True for order-date text that names the day of its daily file, else false.

    It compares text, which costs much less than parsing both dates. For the lines of accepted
    files it says the same; malformed text may begin with the file's day, too.
    """
    digits = F.replace(F.substring(_col(order_date), 1, 10), F.lit("-"), F.lit(""))
    return F.coalesce(digits == _col(file_date), F.lit(False))


def compact_to_iso(text) -> Column:
    """``YYYYMMDD`` text as ``YYYY-MM-DD`` text (null when it is not a real date)."""
    return F.date_format(F.try_to_date(_col(text), "yyyyMMdd"), "yyyy-MM-dd")


def compact(day) -> Column:
    """A date as YYYYMMDD text, the way daily files are named."""
    return F.date_format(_col(day), "yyyyMMdd")


def month_start(day) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(_col(day), "month")


def month_offset(later, earlier) -> Column:
    """Calendar months from ``earlier`` to ``later``: year difference x 12 plus month difference."""
    later, earlier = _col(later), _col(earlier)
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def day_diff(later, earlier) -> Column:
    """Whole days from ``earlier`` to ``later`` as an int."""
    return F.datediff(_col(later), _col(earlier)).cast("int")


_RUN_DATE_RE = re.compile(RUN_DATE_PATTERN.replace(r"\z", r"\Z"))  # the same end of text in Python


def to_date(value) -> dt.date:
    """Validate a run date given as ``date``, ``YYYYMMDD`` or ``YYYY-MM-DD`` text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = str(value)
    if not _RUN_DATE_RE.match(text):
        raise ValueError(f"not a run date: {value!r}")
    digits = text.replace("-", "")
    return dt.date(int(digits[:4]), int(digits[4:6]), int(digits[6:]))
