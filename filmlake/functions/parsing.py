"""Parse raw feed strings into their declared types. Malformed or oversized input never raises an error."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    lower,
    map_from_arrays,
    regexp_replace,
    trim,
    try_element_at,
    when,
)

from filmlake.schema import Field

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date. Return null for invalid dates such as day 00 or 30 February."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def match_enum_value(text: Column, allowed_values: Sequence[str]) -> Column:
    """Return the allowed value that matches ``text`` case-insensitively, or null if none does."""
    value_lookup = map_from_arrays(
        lit([value.lower() for value in allowed_values]), lit(list(allowed_values))
    )
    return try_element_at(value_lookup, lower(text))


def is_number(text: Column, field: Field, signed: bool = False) -> Column:
    """Check that the trimmed ``text`` is all digits, allowing a fractional part for decimal fields."""
    sign_pattern = "-?" if signed else ""
    fraction_pattern = r"(\.[0-9]+)?" if field.type.startswith("decimal") else ""
    return trim(text).rlike(rf"\A{sign_pattern}[0-9]+{fraction_pattern}\z")


def parse_bounded_number(text: Column, field: Field) -> Column:
    """Cast a well-formed number to the field's type, rounding half up. Return null if it is out of bounds."""
    trimmed = trim(text)
    if field.type.startswith("decimal"):
        # Beyond the sixth decimal place, it only matters whether any digit is nonzero.
        value = regexp_replace(
            trimmed, r"(\.[0-9]{6})0*([1-9]?)[0-9]*", "$1$2"
        ).try_cast("decimal(38,7)")
    else:
        value = trimmed.try_cast("bigint")
    if field.bounds:
        value = when(value.between(*field.bounds), value)
    return value.try_cast(field.type)


def parse_field(text: Column, field: Field) -> Column:
    """Parse ``text`` as the field's type, returning null if it is invalid."""
    if field.values:
        return match_enum_value(text, field.values)
    if field.type == "string":
        return text
    if field.type == "date":
        return parse_iso_date(text)
    if field.type == "timestamp_ntz":
        return text.try_cast(field.type)
    return when(is_number(text, field), parse_bounded_number(text, field))


def get_validation_error(text: Column, field: Field) -> Column:
    """Return the validation error ('length', 'type' or 'range'), or null if ``text`` is valid or null."""
    if field.type == "string":
        return when(length(text) > field.max_length, "length")
    if field.type == "date":
        return when(text.isNotNull() & parse_iso_date(text).isNull(), "type")
    is_well_formed = is_number(text, field, signed=True)
    return when(~is_well_formed, "type").when(
        is_well_formed & parse_bounded_number(text, field).isNull(), "range"
    )
