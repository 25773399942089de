"""Versioned output tables with atomic commits.

Spark's overwrite mode deletes before it writes, so a run that fails halfway loses the previous
result, and a job cannot overwrite rows that it is still reading. Here every write goes to a new
folder and is then committed by a manifest listing the folders that make up the table:

    <table>/version=00000002-9c1e77b0/day=2020-12-14/part-....parquet
    <table>/_current/00000002.json

A table supports one writer at a time. A long-running writer deletes its own superseded folders
after a grace period. It never deletes folders from an earlier run; `superseded_folders` lists
those for a retention job.
"""

import json
import time
from collections.abc import Callable, Collection
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokewise.storage.files import Folder, literal

FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {"header": "true"},
    "json": {"ignoreNullFields": "false"},
}


class StoredTable:
    """A versioned table in its own folder, optionally partitioned by one non-null column."""

    # How long a superseded version is retained so that active readers can finish.
    grace_seconds = 3600

    # Once a partition has more folders than this, its small recent appends are compacted.
    max_appends = 32

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
        file_format: str = "parquet",
    ):
        if file_format not in FORMAT_OPTIONS:
            supported_formats = ", ".join(FORMAT_OPTIONS)
            raise ValueError(
                f"Unknown format {file_format!r}; choose from {supported_formats}"
            )
        self.path = path.rstrip("/")
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(schema)
        self.partition_by = partition_by
        self._format = file_format
        self._layout = {
            "schema": schema,
            "partition_by": partition_by,
            "file_format": file_format,
        }
        self._last_seen: dict | None = None
        self._own_writes: set[str] = set()
        self._superseded_at: dict[str, float] = {}

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "StoredTable":
        """Open an existing table using the layout recorded in its latest manifest."""
        manifest = _read_latest_manifest(Folder(spark, path))
        if not manifest["version"]:
            raise FileNotFoundError(f"No table has been written to {path}")
        return cls(spark, path, **manifest["layout"])

    @property
    def version(self) -> int:
        """The number of committed writes."""
        return self._listing()["version"]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current version, or only the given partitions. An unwritten table is empty."""
        folders = self._listing()["folders"]
        selected_partitions = (
            folders.keys() if partitions is None else folders.keys() & partitions
        )
        return self._rows_in(
            [name for key in sorted(selected_partitions) for name in folders[key]]
        )

    def replace(self, df: DataFrame, partitions: Collection[str] | None = None) -> None:
        """Overwrite the table, or only the given partitions, with `df`."""
        if partitions is not None and not partitions:
            return
        manifest = self._listing()
        version = manifest["version"] + 1
        folders = manifest["folders"]
        retained_partitions = (
            set() if partitions is None else folders.keys() - partitions
        )
        new_folders = self._write(df, version)
        if conflicting_partitions := retained_partitions & new_folders.keys():
            raise ValueError(
                f"Rows lie outside the partitions being replaced: {sorted(conflicting_partitions)}"
            )
        self._publish(
            {key: folders[key] for key in retained_partitions} | new_folders, version
        )

    def append(
        self, df: DataFrame, condense: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> list[str]:
        """Append `df` and return the affected partition values.

        When a partition exceeds `max_appends`, its recent appends are compacted and passed through
        `condense`. An older folder is included only once the newer ones are as large in total,
        which limits write amplification.
        """
        manifest = self._listing()
        version = manifest["version"] + 1
        folders = manifest["folders"]
        updated_folders = {
            key: folders.get(key, []) + new_names
            for key, new_names in self._write(df, version).items()
        }
        self._publish(folders | updated_folders, version)
        partitions_to_compact = {
            key: names
            for key, names in updated_folders.items()
            if len(names) > self.max_appends
        }
        if partitions_to_compact:
            retained_folders = {
                key: self._large_steps(names)
                for key, names in partitions_to_compact.items()
            }
            folders_to_compact = [
                name
                for key, names in partitions_to_compact.items()
                for name in names[len(retained_folders[key]) :]
            ]
            compacted_folders = self._write(
                condense(self._rows_in(folders_to_compact)), version + 1
            )
            final_folders = {
                key: names + compacted_folders.get(key, [])
                for key, names in retained_folders.items()
            }
            self._publish(folders | updated_folders | final_folders, version + 1)
        return list(updated_folders)

    def merge(
        self, df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> list[str]:
        """Rewrite the partitions affected by `df` and return their partition values.

        `merge_fn` receives the union of those partitions' existing rows and the new rows.
        """
        affected_partitions = self.partitions_of(df)
        self.replace(
            merge_fn(self.read(affected_partitions).unionByName(df)),
            affected_partitions,
        )
        return affected_partitions

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in `df` as strings."""
        keys_df = df.select(F.col(self.partition_by).cast("string")).distinct()
        return [key for (key,) in keys_df.collect()]

    def _listing(self) -> dict:
        """Return the latest manifest.

        Versions are consecutive, so after one full listing it only probes for the next version.
        """
        manifest = self._last_seen or _read_latest_manifest(self._folder)
        while self._folder.has(name := _manifest_name(manifest["version"] + 1)):
            manifest = json.loads(self._folder.read_text(name))
        self._last_seen = manifest
        return manifest

    def _rows_in(self, folder_names: list[str]) -> DataFrame:
        if not folder_names:
            null_cols = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self._schema
            ]
            return self._spark.range(1).select(*null_cols).filter(F.lit(False))
        df = self._spark.read.load(
            [literal(f"{self.path}/{name}") for name in folder_names],
            self._format,
            self._schema,
            basePath=self.path,
            **FORMAT_OPTIONS[self._format],
        )
        return df.select(*self._schema.names)

    def _large_steps(self, folder_names: list[str]) -> list[str]:
        """Return the folders of a partition to exclude from compaction.

        Folders are taken oldest first, as long as each is larger than all newer ones combined.
        """
        sizes = [self._folder.size_of(name) for name in folder_names]
        count = 0
        while count < len(folder_names) - 2 and sizes[count] > sum(sizes[count + 1 :]):
            count += 1
        return folder_names[:count]

    def _write(self, df: DataFrame, version: int) -> dict[str, list[str]]:
        version_dir = f"version={version:08d}-{uuid4().hex[:8]}"
        partition_cols = [self.partition_by] if self.partition_by else []
        df = df.select(*self._schema.names)
        # Rebalancing coalesces small partitions into few files and splits skewed ones across tasks.
        output_df = df.hint("rebalance", *partition_cols) if partition_cols else df
        output_df.write.partitionBy(*partition_cols).save(
            f"{self.path}/{version_dir}", self._format, **FORMAT_OPTIONS[self._format]
        )
        self._own_writes.add(version_dir)
        if not partition_cols:
            return {"": [version_dir]}
        subfolders = self._folder.glob(f"{version_dir}/{self.partition_by}=*")
        self._own_writes.update(subfolders)
        return {
            unquote(subfolder.rpartition("=")[2]): [subfolder]
            for subfolder in subfolders
        }

    def _publish(self, folders: dict[str, list[str]], version: int) -> None:
        manifest = {"version": version, "layout": self._layout, "folders": folders}
        self._folder.publish_text(_manifest_name(version), json.dumps(manifest))
        now = time.monotonic()
        for name in self._own_writes - _referenced_folders(manifest):
            if now - self._superseded_at.setdefault(name, now) >= self.grace_seconds:
                self._folder.remove(name)
                self._own_writes.remove(name)
                del self._superseded_at[name]


def superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List the folders of the table at `path` that its latest manifest does not reference.

    An in-progress write, or a failed latest write, is excluded until a later write commits.
    """
    table_folder = Folder(spark, path)
    manifest = _read_latest_manifest(table_folder)
    referenced, superseded = _referenced_folders(manifest), []
    for version_dir in table_folder.glob("version=*"):
        if version_dir in referenced:
            superseded += [
                name
                for name in table_folder.glob(f"{version_dir}/*=*")
                if name not in referenced
            ]
        elif version_dir < f"version={manifest['version'] + 1:08d}":
            superseded.append(version_dir)
    return [f"{path.rstrip('/')}/{name}" for name in superseded]


def _manifest_name(version: int) -> str:
    return f"_current/{version:08d}.json"


def _read_latest_manifest(table_folder: Folder) -> dict:
    """Read the latest manifest: the table's `version`, `layout` and `folders` per partition."""
    manifest_name = table_folder.last("_current/*.json")
    return (
        json.loads(table_folder.read_text(manifest_name))
        if manifest_name
        else {"version": 0, "folders": {}}
    )


def _referenced_folders(manifest: dict) -> set[str]:
    """Return the folders that a manifest references, plus their parent version folders."""
    names = {name for folders in manifest["folders"].values() for name in folders}
    return names | {name.partition("/")[0] for name in names}
