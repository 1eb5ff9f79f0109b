"""Expressions for extracting date parts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_parts(date_col: Column | str, prefix: str) -> dict[str, Column]:
    """Return year, month, day of month and quarter expressions, keyed by prefixed column name."""
    return {
        f"{prefix}_year": F.year(date_col),
        f"{prefix}_month": F.month(date_col),
        f"{prefix}_day": F.dayofmonth(date_col),
        f"{prefix}_quarter": F.quarter(date_col),
    }


def month_label(date_col: Column | str) -> Column:
    """Format a date as ``yyyyMM``."""
    return F.date_format(date_col, "yyyyMM")
