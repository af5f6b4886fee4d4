"""Column builders shared by the operators.

Everything here returns a ``pyspark.sql.Column`` made of built-in functions, so
it stays inside whole-stage code generation.
"""

from orderlens.functions.dates import parse_iso_date
from orderlens.functions.numbers import is_number_text, parse_decimal, parse_double
from orderlens.functions.rounding import round_half_even, round_half_up, safe_ratio
from orderlens.functions.text import NULL_TOKENS, nullify_tokens, strip_space, tidy_label, title_case

__all__ = [
    "NULL_TOKENS",
    "is_number_text",
    "nullify_tokens",
    "parse_decimal",
    "parse_double",
    "parse_iso_date",
    "round_half_even",
    "round_half_up",
    "safe_ratio",
    "strip_space",
    "tidy_label",
    "title_case",
]
