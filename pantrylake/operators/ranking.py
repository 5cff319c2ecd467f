"""Top-k and latest-record selection, reduced map-side before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from pantrylake.functions import ColumnOrName


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with a 1-based rank in `place`.

    Spark plans the row number filter as a window group limit on both sides of the shuffle, so each task
    emits at most `k` rows per group regardless of group size.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn("place", row_number).filter(col("place") <= k)


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest version for each key. Uses an aggregation, so it also works on streams."""
    value_cols = [name for name in df.columns if name not in key_cols]
    latest = df.groupBy(*key_cols).agg(
        max_by(struct(*value_cols), struct(*version_cols)).alias("_latest")
    )
    return latest.select(*key_cols, "_latest.*")


def top_rows(df: DataFrame, order_cols: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the global top `k` rows in order, with a 1-based `place`. Only those rows enter the global window."""
    return (
        df.orderBy(*order_cols)
        .limit(k)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_cols)))
    )
