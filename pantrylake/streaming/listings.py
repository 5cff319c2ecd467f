"""Detect barcodes in store listings that are missing from the catalog, and track whether the change feed adds them."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, isnotnull, unix_micros, when
from pyspark.sql.streaming import DataStreamWriter

from pantrylake import tables
from pantrylake.catalog.edits import is_upsert
from pantrylake.functions.barcodes import barcode_number
from pantrylake.operators.as_of import with_next_event
from pantrylake.operators.joins import lookup_join, union_by_name
from pantrylake.sources.incremental import (
    NUM_BUCKETS,
    AppendTable,
    KeyedTable,
    hash_bucket,
)
from pantrylake.sources.store import Store
from pantrylake.streaming.job import StreamingJob, cached

_LISTING_COLUMNS = ("listing_id", "store", "barcode")
_HOUR_MICROS = 3600 * 10**6
_WEEK_MICROS = 7 * 24 * _HOUR_MICROS


class UnknownBarcodeMonitor(StreamingJob):
    """Tracks listings of barcodes missing from the product dump, each with its next upsert within `within_hours`.

    A stream-stream outer join would require watermarks, which drop late rows and hold back the latest
    listings, and it would pair every listing of a barcode with every edit. Instead, both feeds are
    appended to one event log, and each batch recomputes results for the barcodes and weeks it affects.

    The log is partitioned by week. The dump's barcodes are written once into `buckets` hash buckets, and a
    batch reads only the relevant buckets and weeks. To compare against a newer dump, use a new table store.
    """

    table = tables.UNKNOWN_BARCODES

    def __init__(
        self,
        store: Store,
        listings: DataFrame,
        edits: DataFrame,
        products: DataFrame,
        within_hours: int = 14 * 24,
        buckets: int = NUM_BUCKETS,
    ):
        super().__init__(store)
        self.listings = listings
        self.edits = edits
        self.known = AppendTable(
            store, tables.KNOWN_BARCODES, hash_bucket("number", buckets)
        )
        if not self.known.exists():
            self.known.append(
                products.select(barcode_number("code").alias("number")).distinct()
            )
        # Use elapsed time; a day-time interval would be affected by DST in the session time zone.
        self.wait = within_hours * _HOUR_MICROS
        self.events = AppendTable(
            store, tables.BARCODE_EVENTS, floor(unix_micros("time") / _WEEK_MICROS)
        )
        self.sightings = KeyedTable(store, self.table, "listing_id")

    def writer(self) -> DataStreamWriter:
        listing_events = self.listings.select(
            barcode_number("barcode"), "seen_at", *_LISTING_COLUMNS
        ).toDF("number", "time", *_LISTING_COLUMNS)
        upsert_events = (
            self.edits.filter(is_upsert())
            .select(barcode_number("code"), "edited_at")
            .toDF("number", "time")
        )
        return (
            union_by_name([listing_events, upsert_events])
            .dropna(subset="number")
            .writeStream.foreachBatch(self.apply)
        )

    def result(self) -> DataFrame:
        return self.sightings.read()

    def apply(self, events: DataFrame, batch_id: int) -> None:
        """Log the batch's unknown-barcode events and upsert the affected listings. Redelivery is idempotent."""
        with cached(events):
            known_barcodes = self.known.read(parts=self.known.parts_of(events))
            new_events = self.events.append(
                lookup_join(events, known_barcodes, "number", "left_anti"), batch_id
            )

        # New events can affect listings up to `self.wait` earlier, which can match upserts up to `self.wait` after them.
        is_listing = isnotnull("listing_id")
        wait_weeks = ceil(self.wait / _WEEK_MICROS)
        batch_weeks = self.events.parts_of(new_events)
        affected_weeks = {
            week - offset for week in batch_weeks for offset in range(wait_weeks + 1)
        }
        candidate_events = self.events.read(
            parts={
                week + offset
                for week in affected_weeks
                for offset in range(wait_weeks + 1)
            }
        )
        history = lookup_join(
            candidate_events,
            new_events.select("number").distinct(),
            "number",
            "left_semi",
        )
        listings = history.filter(
            is_listing & self.events.part.isin(affected_weeks)
        ).distinct()
        listings = listings.withColumnRenamed("time", "seen_at")
        upserts = history.filter(~is_listing).withColumnRenamed("time", "edited_at")
        enriched_listings = with_next_event(
            listings, upserts, "number", "seen_at", "edited_at"
        )
        added_at = when(
            unix_micros("edited_at") <= unix_micros("seen_at") + self.wait,
            col("edited_at"),
        )
        self.sightings.merge(
            enriched_listings.select(
                *_LISTING_COLUMNS, "seen_at", added_at.alias("added_at")
            ),
            batch_id,
        )
