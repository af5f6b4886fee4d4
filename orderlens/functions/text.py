"""Text normalisation: missing-value tokens, white space and label case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that the shop's CSV drops use for a missing value, matched exactly.
NULL_TOKENS = ["", "NA", "N/A", "null", "NaN"]

# White space as Python's str.strip understands it: ASCII controls plus Unicode
# separators.
_EDGE_SPACE = r"^[\s\p{Z}\x1c-\x1f\x85]+|[\s\p{Z}\x1c-\x1f\x85]+$"

# A label split into alternating runs of letters and non-letters.
_LETTER_RUNS = r"(\p{L}+|\P{L}+)"

# Plain labels that are in title case already, without outer white space.
_TIDY_LABEL = r"\A[A-Z][a-z]*(?:[ &-]+[A-Z][a-z]*)*\z"


def nullify_tokens(col: Column | str) -> Column:
    """NULL when the value is NULL or one of the missing-value tokens."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def strip_space(col: Column | str) -> Column:
    """Remove leading and trailing white space, tabs included."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_SPACE, "")


def title_case(col: Column | str) -> Column:
    """Upper-case every letter that follows a non-letter, lower-case the rest.

    ``north-EAST`` becomes ``North-East`` and ``o'neil 4k`` becomes
    ``O'Neil 4K``. Each run of letters is capitalised on its own, which is what
    a plain ``initcap`` (word boundaries at spaces only) does not do.
    """
    c = F.col(col) if isinstance(col, str) else col
    runs = F.regexp_extract_all(F.lower(c), F.lit(_LETTER_RUNS), 1)
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
        F.array_join(F.transform(runs, lambda r: F.initcap(r)), "")
    )


def tidy_label(col: Column | str) -> Column:
    """:func:`strip_space`, then :func:`title_case`. Most labels are tidy already and are only looked at."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(_TIDY_LABEL), c).otherwise(title_case(strip_space(c)))
