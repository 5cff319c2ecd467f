"""Incrementally update logical products from the change feed as barcodes are reassigned or deleted."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode_outer, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from pantrylake import tables
from pantrylake.catalog.edits import EDIT_ORDER, is_upsert, get_latest_edits
from pantrylake.catalog.logical import group_products, count_distinct_scores
from pantrylake.catalog.staging import PRODUCT_KEY
from pantrylake.functions.names import key_of, get_main_names
from pantrylake.functions.text import normalize
from pantrylake.operators.joins import lookup_join, union_by_name
from pantrylake.sources.incremental import (
    NUM_BUCKETS,
    IS_DELETED,
    KeyedTable,
    hash_bucket,
)
from pantrylake.sources.store import Store
from pantrylake.streaming.job import StreamingJob


class LogicalProductTracking(StreamingJob):
    """Maintains the logical products of all edited barcodes, along with their distinct score counts.

    Streaming state holds the latest edit per barcode. A min aggregate cannot be retracted when a barcode is
    removed, so each batch re-aggregates just the products its barcodes previously belonged to or now belong to.

    One table maps barcodes to product keys and another maps product keys to staged rows. Both use `buckets` hash
    buckets, a count fixed for the life of the store. A batch reads only the buckets for its barcodes and keys.
    """

    table = tables.EDITED_PRODUCTS

    def __init__(self, store: Store, edits: DataFrame, buckets: int = NUM_BUCKETS):
        super().__init__(store)
        self.edits = edits
        self.keys = KeyedTable(
            store, tables.EDITED_BARCODE_KEYS, "code", part=hash_bucket("code", buckets)
        )
        self.members = KeyedTable(
            store,
            tables.EDITED_PRODUCT_MEMBERS,
            "membership",
            part=hash_bucket(PRODUCT_KEY, buckets),
        )
        self.products = KeyedTable(store, self.table, PRODUCT_KEY)

    def writer(self) -> DataStreamWriter:
        names = when(is_upsert(), get_main_names("product_name")).alias("names")
        records = self.edits.select(
            "code",
            *EDIT_ORDER,
            "brands",
            names,
            col("nutriscore_score").alias("nutriscore")
        )
        return (
            get_latest_edits(records)
            .writeStream.outputMode("update")
            .foreachBatch(self.apply)
        )

    def result(self) -> DataFrame:
        return self.products.read()

    def apply(self, latest_edits: DataFrame, batch_id: int) -> None:
        """Merge the staged rows for the batch's barcodes, then recompute the affected products."""
        staged_edits = latest_edits.withColumn("name", explode_outer("names")).select(
            "code",
            key_of("brands", "name").alias(PRODUCT_KEY),
            "brands",
            normalize("name").alias("normalized_product_name"),
            "nutriscore",
        )
        changes = self.keys.merge(
            staged_edits.withColumn(IS_DELETED, col(PRODUCT_KEY).isNull()), batch_id
        )
        upserts = changes.dropna(subset=PRODUCT_KEY)
        changed_codes = changes.select("code")
        membership_key = struct(PRODUCT_KEY, "code")
        if not self.keys.exists(before=batch_id):
            self.members.merge(
                upserts.withColumn("membership", membership_key), batch_id
            )
            self.products.merge(
                group_products(upserts, count_distinct_scores()), batch_id
            )
            return

        previous_members = self.keys.read(
            before=batch_id, parts=self.keys.parts_of(changed_codes)
        ).join(changed_codes, "code", "left_semi")
        member_changes = union_by_name(
            [
                upserts,
                previous_members.select(
                    "code", PRODUCT_KEY, lit(True).alias(IS_DELETED)
                ),
            ]
        )
        affected_keys = (
            self.members.merge(
                member_changes.withColumn("membership", membership_key), batch_id
            )
            .select(PRODUCT_KEY)
            .distinct()
        )
        members = lookup_join(
            self.members.read(parts=self.members.parts_of(affected_keys)),
            affected_keys,
            PRODUCT_KEY,
            "left_semi",
        )
        self.products.replace_keys(
            affected_keys, group_products(members, count_distinct_scores()), batch_id
        )
