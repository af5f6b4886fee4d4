"""Day-level backtest predictions of demand models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PREDICTION_COLUMNS = {
    "series_id": "string",
    "model": "string",
    "order_date": "date",
    "y_true": "double",
    "y_pred": "double",
}


def read_model_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read backtest predictions, binding columns by name."""
    df = spark.read.parquet(path)
    missing = [c for c in PREDICTION_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"predictions are missing columns: {', '.join(missing)}")
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in PREDICTION_COLUMNS.items()])
