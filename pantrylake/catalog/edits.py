"""Change feed processing: upserts, deletes and per-barcode identity history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, struct, when

from pantrylake.catalog.staging import PRODUCT_KEY, staged_rows
from pantrylake.functions.measures import zero_if_null
from pantrylake.functions.names import key_of, get_main_names
from pantrylake.operators.ranking import latest_per_key
from pantrylake.operators.sliced_window import (
    SlicedWindow,
    over_preceding,
    over_following,
)

# A barcode's edits are ordered by event time, then edit id. Arrival order is ignored.
EDIT_ORDER = ("edited_at", "edit_id")


def is_upsert() -> Column:
    """Return whether an edit is an upsert, which carries the full new record. Any other kind deletes the barcode."""
    return col("edit_kind") == "upsert"


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit for each code."""
    return latest_per_key(edits, ["code"], EDIT_ORDER)


def stage_edits(edits: DataFrame) -> DataFrame:
    """Stage upserts the same way as product records."""
    return staged_rows(edits.filter(is_upsert()))


def build_identity_history(edits: DataFrame) -> DataFrame:
    """Build each barcode's SCD Type 2 history, starting a new version when its product key or deleted flag changes.

    A version is valid from its first edit until the next version starts. Sliced windows handle skew, so a
    test barcode with a large share of all edits is not sorted by a single task.
    """
    first_main_name = get(get_main_names("product_name"), 0)
    key = when(is_upsert(), key_of("brands", first_main_name))
    states = edits.select(
        col("code").alias("barcode"),
        *EDIT_ORDER,
        (~is_upsert()).alias("is_deleted"),
        key.alias(PRODUCT_KEY)
    ).distinct()

    window = SlicedWindow(["barcode"], EDIT_ORDER)
    state = struct("is_deleted", PRODUCT_KEY)
    with_previous = window.add(
        window.slice(states),
        previous=over_preceding("max", struct(*EDIT_ORDER, state.alias("state"))),
        later_edits=over_following("sum", lit(1)),
    )
    version_starts = with_previous.filter(
        ~state.eqNullSafe(col("previous.state"))
    ).withColumn("left", col("later_edits") + 1)
    versions = window.add(
        version_starts,
        earlier_versions=over_preceding("sum", lit(1)),
        following=over_following("min", struct(*EDIT_ORDER, "left")),
    )
    return versions.select(
        "barcode",
        (col("earlier_versions") + 1).alias("version_no"),
        "is_deleted",
        PRODUCT_KEY,
        col("edited_at").alias("valid_from"),
        col("following.edited_at").alias("valid_to"),
        (col("left") - zero_if_null("following.left")).alias("edits"),
    )
