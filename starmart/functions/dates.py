"""Date-text parsing for the staging extracts.

Purchases carry day-first text (``d/m/yyyy``) and the sales report
month-first text (``m/d/yyyy``).  A valid text is one or two digits, ``/``,
one or two digits, ``/``, four digits and nothing else, naming a real
calendar day.  Everything else -- empty text, dashes, two-digit years,
surrounding spaces, 31 February -- is invalid.

The expressions are built-in Spark functions, so they stay inside
whole-stage code generation.  Lenient parsing turns invalid text into NULL;
strict parsing raises on the first invalid, non-NULL text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.model import DAY_FIRST, MONTH_FIRST

# Shape every valid date text has: 1-2 digits / 1-2 digits / 4 digits.
DATE_TEXT_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def _column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_date(col: Column | str, pattern: str, strict: bool = False) -> Column:
    """Parse date text with ``pattern``; NULL stays NULL.

    With ``strict`` an invalid non-NULL text stops the job with an error that
    names the text; otherwise it becomes NULL.
    """
    text = _column(col)
    parsed = F.when(text.rlike(DATE_TEXT_SHAPE), F.try_to_date(text, pattern))
    if not strict:
        return parsed
    return F.when(text.isNull(), F.lit(None).cast("date")).when(
        parsed.isNotNull(), parsed
    ).otherwise(
        F.raise_error(F.concat(F.lit("invalid date text: '"), text, F.lit("'"))).cast("date")
    )


def parse_day_first(col: Column | str, strict: bool = False) -> Column:
    """Day/month/year text as a date: '03/04/2024' is 3 April 2024."""
    return parse_date(col, DAY_FIRST, strict)


def parse_month_first(col: Column | str, strict: bool = False) -> Column:
    """Month/day/year text as a date: '03/04/2024' is 4 March 2024."""
    return parse_date(col, MONTH_FIRST, strict)


def is_invalid_date_text(col: Column | str, pattern: str) -> Column:
    """True for non-NULL text that does not parse under ``pattern``."""
    text = _column(col)
    return text.isNotNull() & parse_date(text, pattern).isNull()


def unix_seconds_to_utc_date(col: Column | str) -> Column:
    """The UTC calendar day of a Unix-seconds number, independent of the session time zone."""
    seconds = _column(col)
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def month_start(col: Column | str) -> Column:
    """First day of the month of a date; NULL stays NULL."""
    return F.trunc(_column(col), "month")
