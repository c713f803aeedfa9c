"""Column expressions shared by the operators (all JVM-side built-ins)."""

from candela.functions.columns import (
    command_day,
    date_parts,
    is_json_object,
    nan_to_null,
    parse_json_object,
    strict_iso_date,
    volume_to_long,
    with_date_parts,
)

__all__ = [
    "command_day",
    "date_parts",
    "is_json_object",
    "nan_to_null",
    "parse_json_object",
    "strict_iso_date",
    "volume_to_long",
    "with_date_parts",
]
