"""Strict parsing and validation of CSV lines and fields.

Spark's CSV reader and casts are too permissive for validating input files: they repair malformed quoting and accept
``1d``, `` 7`` or ``yes``. These expressions accept only what the format allows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelcast.functions.arithmetic import is_finite

# Field values treated as null, whether quoted or not.
MISSING_MARKERS = ("", "NA", "NaN")

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_BOOLEAN = r"\A(?i:true|false)\z"
_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Common formats for each type that are always valid and that Spark's CSV parser reads identically.
_FAST_PATH_PATTERNS = {
    "bigint": r"-?[0-9]{1,18}+",
    "double": r"-?[0-9]{1,99}+(?:\.[0-9]++)?+",
    "boolean": r"true|false",
    "date": r"(?:19|20)[0-9]{2}-(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])",
    "string": r'(?!NA\b|NaN\b)[^,"\p{Cntrl}]++',
}


def null_if_missing(field: Column) -> Column:
    """Replace missing-value markers with null."""
    return F.when(~field.isin(*MISSING_MARKERS), field)


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, with missing values as null. Return null if the quoting is malformed."""
    raw_fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"))
    fields = F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_LINE), F.transform(raw_fields, _unquote)
    )
    return F.transform(fields, null_if_missing)


def passes_fast_validation(line: Column, schema: StructType) -> Column:
    """Run a fast check that accepts most valid lines and no invalid ones. Only the rest need per-field validation."""
    patterns = [
        f"(?:{_FAST_PATH_PATTERNS[field.dataType.simpleString()]}){'?+' if field.nullable else ''}"
        for field in schema
    ]
    return line.rlike(rf"\A{','.join(patterns)}\z")


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def is_integer(field: Column) -> Column:
    """Check that a field is an optionally signed integer that fits in 64 bits."""
    return field.rlike(_INTEGER) & field.try_cast("bigint").isNotNull()


def is_decimal(field: Column) -> Column:
    """Check that a field is a finite decimal number with an optional exponent."""
    return field.rlike(_DECIMAL) & is_finite(field.try_cast("double"))


def is_boolean(field: Column) -> Column:
    """Check that a field is ``true`` or ``false``, ignoring case."""
    return field.rlike(_BOOLEAN)


def is_date(field: Column) -> Column:
    """Check that a field is a valid calendar date in ``yyyy-MM-dd`` format."""
    return field.rlike(_DATE) & field.try_cast("date").isNotNull()


TYPE_CHECKS = {
    "bigint": is_integer,
    "double": is_decimal,
    "boolean": is_boolean,
    "date": is_date,
}


def fits_type(field: Column, type_name: Column) -> Column:
    """Check that a field is null or a valid value of the given type. Any value is a valid ``string``."""
    is_valid = F.when(field.isNull() | (type_name == "string"), True)
    for name, check in TYPE_CHECKS.items():
        is_valid = is_valid.when(type_name == name, check(field))
    return is_valid
