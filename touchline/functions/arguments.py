"""Checks of the ``date`` argument of the statistics endpoints."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date, optionally followed by 'T' or one space and HH:MM or HH:MM:SS.
DATE_ARGUMENT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?)?\z"


def parse_date_argument(text: Column) -> Column:
    """The calendar date a ``date`` argument names, or NULL when it is malformed.

    The date part must be a real calendar day: it is parsed and formatted back, so that
    '2024-02-30' does not pass.
    """
    day_text = F.substring(text, 1, 10)
    day = F.try_to_date(day_text, "yyyy-MM-dd")
    well_formed = text.rlike(DATE_ARGUMENT_PATTERN) & (F.date_format(day, "yyyy-MM-dd") == day_text)
    return F.when(well_formed, day)


def valid_date_argument(text: Column) -> Column:
    return parse_date_argument(text).isNotNull()
