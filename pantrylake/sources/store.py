"""Layered table store: the table `layer.name` is stored as Parquet in `<root>/layer/name`."""

import json
import re
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pantrylake.errors import (
    UnmanagedDirectoryError,
    MissingTableError,
    TableNameConflictError,
)
from pantrylake.session import scratch_path
from pantrylake.sources import files
from pantrylake.sources.amendments import (
    Amendment,
    build_amended_query,
    parquet_table,
    write_amendment_batch,
)

# Records a table's schema, its version and the versions of its upstream tables. It is written
# last as a commit marker, so a directory without it is left over from an interrupted write.
_BUILD_METADATA_FILE = "_BUILD.json"

# Marker file written when a store first registers a table. Stores without it skip catalog lookups.
_REGISTRY_PATH = "_tables/registered"
_VIEW_COMMENT = "A table of the pantrylake store"
_TABLE_NAME_PATTERN = re.compile(r"([a-z][a-z0-9_]*)\.([a-z][a-z0-9_]*)")


class Store:
    """Manages named tables under a root directory on any file system Spark supports, without a metastore.

    If `root` is omitted, a new, empty store is created in the cluster's shared scratch directory,
    for runs that only need temporary tables.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else scratch_path(spark, "store")
        self._amendments = f"{self.root}/amendments"
        self._comment = f"{_VIEW_COMMENT} {uuid.uuid5(uuid.NAMESPACE_URL, self.root)}"

    def path(self, table: str) -> str:
        """Return the table's directory, validating the name to prevent path traversal."""
        name_match = _TABLE_NAME_PATTERN.fullmatch(table)
        if not name_match:
            raise ValueError(f"{table!r} is not a table name of the form layer.name")
        return "/".join([self.root, *name_match.groups()])

    def publish(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        built_from: Sequence[str] = (),
    ) -> DataFrame:
        """Create or overwrite the table, creating its layer if needed, and return the stored rows.

        `built_from` lists the upstream tables, whose versions are recorded for `is_built_from`. If the table's
        directory exists but was not created by `publish`, raise `UnmanagedDirectoryError` without modifying it.
        """
        self._claim(table)
        path = self.path(table)
        input_versions = self._versions(built_from)
        metadata = {
            "version": uuid.uuid4().hex,
            "built_from": input_versions,
            "schema": df.schema.jsonValue(),
        }
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.parquet(path, partitionBy=list(partition_by) or None)
        files.write_text_atomic(
            self.spark, f"{path}/{_BUILD_METADATA_FILE}", json.dumps(metadata)
        )
        self._renew_entry(table)
        return self.spark.read.schema(df.schema).parquet(path)

    def amend(self, amendments: Mapping[str, Amendment]) -> None:
        """Atomically replace rows by key across published tables. If interrupted, no table is changed."""
        self.require(*amendments)
        versions = self._versions(list(amendments))
        write_amendment_batch(
            self.spark,
            self._amendments,
            {versions[table]: amendment for table, amendment in amendments.items()},
        )
        for table in amendments:
            self._renew_entry(table)

    def exists(self, table: str) -> bool:
        """Return whether the table has been published and its last write completed."""
        return bool(self._stamp(table))

    def is_built_from(self, table: str, input_tables: Sequence[str]) -> bool:
        """Return whether the table was published from `input_tables` and none has been overwritten since."""
        return self._stamp(table).get("built_from") == self._versions(input_tables)

    def require(self, *tables: str) -> None:
        """Raise `MissingTableError` if any of the tables are missing or incomplete, listing each one."""
        missing = [table for table in tables if not self.exists(table)]
        if missing:
            raise MissingTableError(
                f"missing or incomplete in {self.root}: {', '.join(missing)}"
            )

    def read(self, table: str, count_by: str | None = None) -> DataFrame:
        """Read a published table with amendments applied. With `count_by`, return a row `count` grouped by that column."""
        self.require(table)
        metadata = self._stamp(table)
        if query := self._amended(table, metadata, count_by):
            return self.spark.sql(query)
        df = self.spark.read.schema(StructType.fromJson(metadata["schema"])).parquet(
            self.path(table)
        )
        return df if count_by is None else df.groupBy(count_by).count()

    def register(self, table: str) -> str:
        """Register a published table as a view of the same name in the session catalog, and return the name.

        The view reflects later overwrites and amendments, including schema changes. It replaces a view registered
        by any store. If another object has the name, raise `TableNameConflictError` without modifying it.
        """
        self.require(table)
        if not self._entry_comment(table, default=_VIEW_COMMENT).startswith(
            _VIEW_COMMENT
        ):
            raise TableNameConflictError(
                f"{table} is already in the catalog, and is not a table of a store"
            )
        layer = table.split(".")[0]
        location = f"{self.root}/{layer}".replace("'", r"\'")
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {layer} LOCATION '{location}'")
        query = (
            self._amended(table, self._stamp(table))
            or f"SELECT * FROM {parquet_table(self.path(table))}"
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {table} WITH SCHEMA EVOLUTION COMMENT '{self._comment}' AS {query}"
        )
        if not files.exists(self.spark, marker_path := f"{self.root}/{_REGISTRY_PATH}"):
            files.write_text_atomic(self.spark, marker_path, "")
        return table

    def _renew_entry(self, table: str) -> None:
        if (
            files.exists(self.spark, f"{self.root}/{_REGISTRY_PATH}")
            and self._entry_comment(table) == self._comment
        ):
            self.register(table)

    def _entry_comment(self, table: str, default: str = "") -> str:
        catalog = self.spark.catalog
        return (
            catalog.getTable(table).description or ""
            if catalog.tableExists(table)
            else default
        )

    def _amended(
        self, table: str, metadata: dict, count_by: str | None = None
    ) -> str | None:
        columns = [field["name"] for field in metadata["schema"]["fields"]]
        return build_amended_query(
            self.spark,
            self._amendments,
            metadata["version"],
            self.path(table),
            columns,
            count_by,
        )

    def _claim(self, table: str) -> None:
        """Write an ownership marker outside the table's directory so that it survives an interrupted overwrite."""
        path = self.path(table)
        marker_path = f"{self.root}/_tables/{table}"
        if not files.exists(self.spark, marker_path):
            if files.exists(self.spark, path):
                raise UnmanagedDirectoryError(
                    f"{path} exists, but is not a table of this store"
                )
            files.write_text_atomic(self.spark, marker_path, "")

    def _stamp(self, table: str) -> dict:
        return json.loads(
            files.read_text(self.spark, f"{self.path(table)}/{_BUILD_METADATA_FILE}")
            or "{}"
        )

    def _versions(self, tables: Sequence[str]) -> dict[str, str | None]:
        return {table: self._stamp(table).get("version") for table in tables}
