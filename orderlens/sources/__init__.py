"""Readers and writers for the shop's tables."""

from orderlens.sources.feed import BUSINESS_COLUMNS, read_raw_feed, require_columns
from orderlens.sources.predictions import read_model_predictions

__all__ = [
    "BUSINESS_COLUMNS",
    "read_model_predictions",
    "read_raw_feed",
    "require_columns",
]
