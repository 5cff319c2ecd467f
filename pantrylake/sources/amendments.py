"""Atomic merge-on-read updates to published tables, without rewriting them.

An amendment holds a set of keys and their replacement rows. It applies to one table version, so republishing
the table supersedes it. A batch is committed when its manifest is written and is invisible to readers until then.
"""

import json
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pantrylake.operators.joins import union_by_name
from pantrylake.sources import files


class Amendment(NamedTuple):
    """The `keys` to amend and the `rows` that replace all of their existing rows.

    `keys` has a single column, named as in the table. Every key in `rows` must also be in `keys`.
    """

    keys: DataFrame
    rows: DataFrame


def write_amendment_batch(
    spark: SparkSession,
    amendments_dir: str,
    amendments_by_version: Mapping[str, Amendment],
) -> None:
    """Commit the amendments as the next batch, replacing any interrupted batch."""
    batch_no, manifest = _get_latest_amendment_batches(spark, amendments_dir)
    for version, (keys_df, rows_df) in amendments_by_version.items():
        changes_df = union_by_name([rows_df.withColumn("is_row", lit(True)), keys_df])
        changes_df.write.mode("overwrite").parquet(
            f"{amendments_dir}/{version}/batch_no={batch_no + 1}"
        )
        manifest[version] = keys_df.columns[0], batch_no + 1
    files.write_text_atomic(
        spark, f"{amendments_dir}/batch-{batch_no + 1:09d}.json", json.dumps(manifest)
    )


def build_amended_query(
    spark: SparkSession,
    amendments_dir: str,
    version: str,
    path: str,
    columns: Sequence[str],
    count_by: str | None = None,
) -> str | None:
    """Return SQL for the current rows of the table version at `path`, or None if it has no amendments.

    Each key's rows come from the latest batch containing that key; the published table is batch 0. With `count_by`,
    the query returns that column and a `count`. Rows are pre-aggregated before the join, so only counts are shuffled.
    """
    manifest = _get_latest_amendment_batches(spark, amendments_dir)[1]
    if version not in manifest:
        return None
    (key, batch_no), select_list = manifest[version], ", ".join(
        f"`{name}`" for name in columns
    )
    # A batch stores keys and rows in separate files, so each of the two scans of `changes` skips the other's files.
    ctes = f"""
        WITH changes AS (SELECT * FROM {parquet_table(f"{amendments_dir}/{version}")} WHERE batch_no <= {batch_no}),
        newest AS (
            SELECT `{key}` AS amended_key, max(batch_no) AS newest_batch
            FROM changes WHERE is_row IS NULL GROUP BY `{key}`),
        stored AS (
            SELECT {select_list}, 0 AS batch_no FROM {parquet_table(path)}
            UNION ALL SELECT {select_list}, batch_no FROM changes WHERE is_row)"""
    # As in `lookup_join`, also comparing the hashes lets Spark split a hot key.
    join_condition = f"`{key}` = amended_key AND hash(`{key}`) = hash(amended_key)"
    latest_batch_clause = f"LEFT JOIN newest ON {join_condition} WHERE batch_no = coalesce(newest_batch, 0)"
    if count_by is None:
        return f"{ctes} SELECT {select_list} FROM stored {latest_batch_clause}"
    counts_sql = f"SELECT `{count_by}` AS counted, `{key}`, batch_no, count(*) AS count FROM stored GROUP BY ALL"
    return f"{ctes} SELECT counted AS `{count_by}`, sum(count) AS count FROM ({counts_sql}) {latest_batch_clause} GROUP BY ALL"


def parquet_table(path: str) -> str:
    """Return the Spark SQL table identifier for a Parquet directory."""
    return f"parquet.`{path.replace('`', '``')}`"


def _get_latest_amendment_batches(
    spark: SparkSession, amendments_dir: str
) -> tuple[int, dict[str, tuple[str, int]]]:
    """Return the committed batch count and each amended table version's key column and latest batch number."""
    manifest_paths = files.glob_paths(spark, f"{amendments_dir}/batch-*.json")
    return len(manifest_paths), (
        json.loads(files.read_text(spark, max(manifest_paths)))
        if manifest_paths
        else {}
    )
