"""Streaming jobs that stage the change feed and compute daily data quality metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from pantrylake import tables
from pantrylake.catalog.edits import stage_edits
from pantrylake.catalog.staging import PRODUCT_KEY
from pantrylake.functions import ColumnOrName
from pantrylake.functions.measures import is_within_hours, utc_day
from pantrylake.sources.incremental import AppendTable, KeyedTable
from pantrylake.sources.store import Store
from pantrylake.streaming.job import StreamingJob, cached

STAGED_EDIT_COLUMNS = (
    "edited_at",
    "barcode",
    "normalized_brand",
    "normalized_product_name",
    "is_groupable",
    PRODUCT_KEY,
    "has_quality_errors",
    "quality_error_count",
    "nutriscore",
)


def stage_deduplicated_edits(edits: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Stage edits and deduplicate on (`edit_id`, `name_no`), returning the key and `columns` of the first delivery."""
    return (
        stage_edits(edits)
        .select("edit_id", "name_no", *columns)
        .dropDuplicates(["edit_id", "name_no"])
    )


class EditStaging(StreamingJob):
    """Appends each upsert to the staging layer, one row per main name. Spark's file sink ensures exactly-once writes."""

    table = tables.STAGED_EDITS

    def __init__(self, store: Store, edits: DataFrame):
        super().__init__(store)
        self.edits = edits

    def writer(self) -> DataStreamWriter:
        staged_edits = stage_deduplicated_edits(self.edits, *STAGED_EDIT_COLUMNS)
        return staged_edits.writeStream.format("parquet").option(
            "path", self.store.path(self.table)
        )

    def result(self) -> DataFrame:
        return self.store.spark.read.parquet(self.store.path(self.table))


class DailyQuality(StreamingJob):
    """Counts staged edits, missing brands and errors per edit date, and quarantines late-arriving edits.

    Lateness is based on each edit's `edited_at` and `received_at`, so it is independent of batch boundaries.
    """

    table = tables.DAILY_QUALITY

    def __init__(self, store: Store, edits: DataFrame, late_after_hours: int = 48):
        super().__init__(store)
        self.edits = edits
        self.is_on_time = is_within_hours("edited_at", "received_at", late_after_hours)
        self.days = KeyedTable(store, self.table, "edit_day")
        self.late_edits = AppendTable(store, tables.LATE_EDITS)

    def writer(self) -> DataStreamWriter:
        return stage_deduplicated_edits(
            self.edits, "received_at", *STAGED_EDIT_COLUMNS
        ).writeStream.foreachBatch(self.apply)

    def result(self) -> DataFrame:
        return self.days.read()

    def apply(self, staged_edits: DataFrame, batch_id: int) -> None:
        """Add the batch's counts to the totals from before this batch, which makes retries idempotent."""
        metric_conditions = self._counted_rows()
        with cached(staged_edits):
            self.late_edits.append(staged_edits.filter(~self.is_on_time), batch_id)
            flags = [
                condition.cast("long").alias(name)
                for name, condition in metric_conditions.items()
            ]
            partial_counts = staged_edits.select(
                utc_day("edited_at").alias("edit_day"), *flags
            )
            if self.days.exists(before=batch_id):
                partial_counts = partial_counts.unionByName(
                    self.days.read(before=batch_id)
                )
            self.days.merge(
                partial_counts.groupBy("edit_day").agg(
                    *[F.sum(name).alias(name) for name in metric_conditions]
                ),
                batch_id,
            )

    def _counted_rows(self) -> dict[str, Column]:
        return {
            "staged_rows": self.is_on_time,
            "missing_brand_rows": self.is_on_time & ~col("is_groupable"),
            "flagged_rows": self.is_on_time & col("has_quality_errors"),
            "error_rows": self.is_on_time & (col("quality_error_count") > 0),
            "late_rows": ~self.is_on_time,
        }
