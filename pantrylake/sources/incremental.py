"""Store tables that are updated incrementally in batches.

Each batch writes its own Parquet directory, named by batch number, and readers see only committed
directories. An interrupted batch is therefore never visible, a retried batch overwrites its own
directory, and no batch rewrites data from earlier batches.

A table can be partitioned by an integer expression (`part`), such as a day or a `hash_bucket`. Each
partition of a batch is a subdirectory, and readers can pass `parts` to prune all other partitions.
"""

import json
import re
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from pantrylake.errors import InconsistentStoreError, MissingTableError
from pantrylake.operators.joins import lookup_join, union_by_name
from pantrylake.sources import files
from pantrylake.sources.store import Store

IS_DELETED = "is_deleted"
SNAPSHOT_INTERVAL = 16
NUM_BUCKETS = 16

# Spark writes this file last, so a directory without it is left over from an interrupted write.
_SUCCESS_MARKER = "_SUCCESS"
_COMMITTED_DIR_PATTERN = re.compile(rf"(.*/(batch|snapshot)-(\d+))/{_SUCCESS_MARKER}")
_PARTITION_COLUMN = "part"
# Stores a partitioned table's partition expression, and its schema because empty batches have no data files.
_LAYOUT = "_LAYOUT.json"


def hash_bucket(column: str, num_buckets: int) -> Column:
    """Hash a column's value to a bucket ID in [0, num_buckets)."""
    return pmod(xxhash64(column), lit(num_buckets))


class _CommittedDir(NamedTuple):
    batch_no: int
    is_snapshot: bool
    path: str


class _BatchedTable:
    def __init__(self, store: Store, name: str, part: Column | None = None):
        self.spark = store.spark
        self.name = name
        self.path = store.path(name)
        self.part = part
        self._schema: StructType | None = None
        if layout := json.loads(
            files.read_text(self.spark, f"{self.path}/{_LAYOUT}") or "{}"
        ):
            if part is not None and layout["part"] != str(part):
                raise InconsistentStoreError(
                    f"{name} is divided by {layout['part']}, not by {part}"
                )
            self._schema = StructType.fromJson(layout["schema"])

    def parts_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition values for the rows in `df`."""
        return {partition for (partition,) in df.select(self.part).distinct().collect()}

    def exists(self, before: int | None = None) -> bool:
        """Return whether any batch is committed, considering only batch numbers below `before` if given."""
        return bool(self._folders(before))

    def next_batch_no(self) -> int:
        """Return the last committed batch number plus one, or 0 for a new table."""
        return max((batch_dir.batch_no + 1 for batch_dir in self._folders()), default=0)

    def _folders(self, before: int | None = None) -> list[_CommittedDir]:
        matches = filter(
            None,
            map(
                _COMMITTED_DIR_PATTERN.fullmatch,
                files.glob_paths(self.spark, f"{self.path}/*/{_SUCCESS_MARKER}"),
            ),
        )
        batch_dirs = sorted(
            _CommittedDir(int(match[3]), match[2] == "snapshot", match[1])
            for match in matches
        )
        return [
            batch_dir
            for batch_dir in batch_dirs
            if before is None or batch_dir.batch_no < before
        ]

    def _stored_folders(self, before: int | None) -> list[_CommittedDir]:
        batch_dirs = self._folders(before)
        if not batch_dirs:
            raise MissingTableError(f"{self.name} has no complete batch in {self.path}")
        return batch_dirs

    def _write(self, df: DataFrame, kind: str, batch_no: int) -> str:
        path = f"{self.path}/{kind}-{batch_no:09d}"
        writer = df.write
        if self.part is not None:
            if not files.exists(self.spark, layout_path := f"{self.path}/{_LAYOUT}"):
                layout = {"part": str(self.part), "schema": df.schema.jsonValue()}
                files.write_text_atomic(self.spark, layout_path, json.dumps(layout))
            writer = (
                df.withColumn(_PARTITION_COLUMN, self.part)
                .hint("rebalance", _PARTITION_COLUMN)
                .write.partitionBy(_PARTITION_COLUMN)
            )
        writer.options(
            partitionOverwriteMode="static",
            **{"mapreduce.fileoutputcommitter.marksuccessfuljobs": True},
        )
        writer.mode("overwrite").parquet(path)
        self._schema = df.schema
        return path

    def _scan(self, *paths: str, parts: Collection[int] | None = None) -> DataFrame:
        if self._schema is None:
            self._schema = self.spark.read.parquet(paths[0]).schema
        if parts is not None:
            partition_dirs = (
                partition_dir
                for path in paths
                for partition_dir in files.glob_paths(
                    self.spark, f"{path}/{_PARTITION_COLUMN}=*"
                )
            )
            paths = [
                partition_dir
                for partition_dir in partition_dirs
                if int(partition_dir.rpartition("=")[2]) in parts
            ]
        return self.spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )


class AppendTable(_BatchedTable):
    """An append-only table."""

    def append(self, df: DataFrame, batch_no: int | None = None) -> DataFrame:
        """Write `df` as batch `batch_no` (default: the next batch) and return the stored rows."""
        return self._scan(
            self._write(
                df, "batch", self.next_batch_no() if batch_no is None else batch_no
            )
        )

    def read(
        self, before: int | None = None, parts: Collection[int] | None = None
    ) -> DataFrame:
        """Read the committed rows, optionally limited to batch numbers below `before` and partitions in `parts`."""
        return self._scan(
            *[batch_dir.path for batch_dir in self._stored_folders(before)], parts=parts
        )


class KeyedTable(_BatchedTable):
    """A merge-on-read table in which each batch replaces all rows for the keys it contains.

    A batch stores only its changes, which are applied to the latest snapshot at read time. After
    `snapshot_every` batches they are compacted into a new snapshot, which bounds the read cost.
    The partition expression `part` must depend only on the key.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        key: str,
        snapshot_every: int = SNAPSHOT_INTERVAL,
        part: Column | None = None,
    ):
        super().__init__(store, name, part)
        self.key = key
        self.snapshot_every = snapshot_every

    def load(self, df: DataFrame) -> None:
        """Write `df` as the initial snapshot (batch 0) of a new table. Keys may be duplicated or null."""
        self._write(_with_deleted_flag(df), "snapshot", 0)

    def merge(self, changes_df: DataFrame, batch_no: int | None = None) -> DataFrame:
        """Upsert `changes_df`, replacing all rows for each of its keys, and return the stored changes.

        A row with `IS_DELETED` set to true is a tombstone that deletes its key.
        """
        batch_no = self.next_batch_no() if batch_no is None else batch_no
        if self.exists(batch_no):
            live_dirs = self._live_folders(batch_no)
            if len(live_dirs) > self.snapshot_every:
                self._write(
                    self.read_with_deleted(batch_no), "snapshot", live_dirs[-1].batch_no
                )
        return self._scan(
            self._write(_with_deleted_flag(changes_df), "batch", batch_no)
        )

    def replace_keys(
        self, keys_df: DataFrame, rows_df: DataFrame, batch_no: int | None = None
    ) -> DataFrame:
        """Upsert `rows_df` and delete the keys in `keys_df` that have no new rows. `keys_df` must be distinct."""
        deleted_keys_df = lookup_join(
            keys_df, rows_df.select(self.key).distinct(), self.key, "left_anti"
        )
        return self.merge(
            union_by_name([rows_df, deleted_keys_df.withColumn(IS_DELETED, lit(True))]),
            batch_no,
        )

    def read(
        self, before: int | None = None, parts: Collection[int] | None = None
    ) -> DataFrame:
        """Read the current state, or the state prior to batch `before`, optionally limited to partitions in `parts`."""
        return (
            self.read_with_deleted(before, parts)
            .filter(~col(IS_DELETED))
            .drop(IS_DELETED)
        )

    def read_with_deleted(
        self, before: int | None = None, parts: Collection[int] | None = None
    ) -> DataFrame:
        """Like `read`, but include tombstones and the `IS_DELETED` column."""
        batches = {
            batch_dir.batch_no: self._scan(batch_dir.path, parts=parts)
            for batch_dir in self._live_folders(before)
        }
        (_, base_df), *deltas = batches.items()
        if not deltas:
            return base_df
        changes_df = union_by_name(
            df.withColumn("_batch_no", lit(batch_no)) for batch_no, df in deltas
        )
        latest_batch_df = changes_df.groupBy(self.key).agg(
            F.max("_batch_no").alias("_batch_no")
        )
        if len(deltas) > 1:
            changes_df = lookup_join(
                changes_df, latest_batch_df, [self.key, "_batch_no"], "left_semi"
            )
        unchanged_df = lookup_join(base_df, latest_batch_df, self.key, "left_anti")
        return unchanged_df.unionByName(changes_df.drop("_batch_no"))

    def _live_folders(self, before: int | None) -> list[_CommittedDir]:
        batch_dirs = self._stored_folders(before)
        return batch_dirs[
            max(
                (i for i, batch_dir in enumerate(batch_dirs) if batch_dir.is_snapshot),
                default=0,
            ) :
        ]


def _with_deleted_flag(df: DataFrame) -> DataFrame:
    is_deleted = (
        coalesce(IS_DELETED, lit(False)) if IS_DELETED in df.columns else lit(False)
    )
    return df.withColumn(IS_DELETED, is_deleted)
