"""Column-level helpers: every function returns a Spark ``Column`` built from
built-in expressions, so it stays inside whole-stage code generation."""

from pawledger.functions.text import (
    blank,
    compact_date,
    contains_any,
    first_decimal,
    first_integer,
    integer_part,
    month_of,
    squeeze_spaces,
)
from pawledger.functions.numbers import (
    half_up_mean,
    half_up_ratio,
    render_fixed,
    render_shortest,
    signed_half_up_ratio,
)

__all__ = [
    "blank", "compact_date", "contains_any", "first_decimal", "first_integer", "integer_part",
    "month_of", "squeeze_spaces", "half_up_ratio", "half_up_mean", "render_fixed", "render_shortest",
    "signed_half_up_ratio",
]
