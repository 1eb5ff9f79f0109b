"""Generic DataFrame transformations that work with any column names.

Missing values are represented as null. The readers in :mod:`parcelcast.sources` convert NaN to null; pass DataFrames
from other sources through :func:`parcelcast.operators.impute.nan_to_null` first. A ``by`` argument lists the grouping
columns, such as the yearly snapshot. Each group is processed independently.
"""
