"""Column expressions shared by the operators."""

from friendgraph.functions.columns import (
    age_on,
    as_date,
    is_decimal,
    label,
    pair_key_text,
    parse_decimal,
    ymd,
)

__all__ = ["age_on", "as_date", "is_decimal", "label", "pair_key_text", "parse_decimal", "ymd"]
