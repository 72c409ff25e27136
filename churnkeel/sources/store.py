"""Crash-safe, versioned output storage with atomic commits.

Nothing is overwritten in place. Each write goes to a new *version* folder and becomes visible only
once its empty commit marker exists in ``_commits``. Creating a single file is atomic even on object
stores, so readers never see a partial write. A version may carry a label, such as a micro-batch id,
which lets a restarted job detect work that is already committed.

Each output expects one writer at a time. Superseded versions are left to the storage retention
policy; this library never deletes output.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from churnkeel.functions.sql import ddl, literal, quote
from churnkeel.plans.frames import (
    collect_at_most,
    with_columns,
    create_local_df,
    project,
    union,
)
from churnkeel.schema import Schema
from churnkeel.session import parallelism
from churnkeel.sources import files, formats

MAX_SELECTED_PARTITIONS = 100_000
_COMMITS_DIR = "_commits"
_SAFE_FOLDER_NAME_PATTERN = r"\A[A-Za-z0-9][A-Za-z0-9._-]{0,99}\z"


class VersionStore:
    """A folder of numbered, immutable versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def create(self) -> None:
        """Create an empty store if it does not exist."""
        files.make_folder(self.spark, f"{self.root}/{_COMMITS_DIR}")

    def committed(self) -> list[str]:
        """Return the paths of the committed versions, oldest first."""
        if not files.is_folder(self.spark, self.root):
            return []
        return sorted(
            f"{self.root}/{name}"
            for name in files.list_names(self.spark, f"{self.root}/{_COMMITS_DIR}")
        )

    def latest(self) -> str | None:
        return next(reversed(self.committed()), None)

    def next_number(self) -> int:
        """Return the latest version number plus one, which preserves ordering after old versions are deleted."""
        latest_dir = self.latest()
        return (
            int(latest_dir.rpartition("/")[2].partition("-")[0]) + 1
            if latest_dir
            else 1
        )

    def labels(self) -> set[str]:
        return {
            version_dir.rpartition("/")[2].rpartition("~")[2]
            for version_dir in self.committed()
        }

    def has(self, label: str) -> bool:
        return label in self.labels()

    @contextmanager
    def draft(self, label: str = "") -> Iterator[str]:
        """Yield a new version path to write to, and commit it if the block exits without an error."""
        version_name = f"{self.next_number():09d}-{uuid.uuid4().hex[:8]}" + (
            f"~{label}" if label else ""
        )
        yield f"{self.root}/{version_name}"
        files.write_text(self.spark, f"{self.root}/{_COMMITS_DIR}/{version_name}", "")


class JsonDocument(VersionStore):
    """A single JSON document that is fully replaced on each write."""

    _FILE = "document.json"

    def replace(self, content: object) -> None:
        with self.draft() as version_dir:
            files.write_text(
                self.spark, f"{version_dir}/{self._FILE}", json.dumps(content, indent=2)
            )

    def text(self) -> str | None:
        version_dir = self.latest()
        return version_dir and files.read_text(
            self.spark, f"{version_dir}/{self._FILE}"
        )


class VersionedTable(VersionStore):
    """A table whose versions share one declared schema."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: Schema,
        file_format: str = "parquet",
    ):
        super().__init__(spark, root)
        self.schema = schema
        self.file_format = file_format

    def _conform(self, df: DataFrame) -> DataFrame:
        return project(
            df,
            **{
                name: f"CAST({quote(name)} AS {sql_type})"
                for name, sql_type in self.schema.items()
            },
        )

    def _write(self, df: DataFrame, label: str) -> None:
        with self.draft(label) as version_dir:
            formats.create_writer(self._conform(df), self.file_format).save(version_dir)

    def _load(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_local_df(self.spark, [], self.schema)
        return (
            formats.create_reader(self.spark, self.file_format)
            .schema(ddl(self.schema))
            .load(list(paths))
        )


class SnapshotTable(VersionedTable):
    """A table that is fully replaced on each write; reads return the latest version."""

    def replace(self, df: DataFrame, label: str = "") -> None:
        self._write(df, label)

    def read(self) -> DataFrame:
        return self._load(self.committed()[-1:])


class AppendOnlyTable(VersionedTable):
    """An append-only table; reads return the union of all versions."""

    def append(self, df: DataFrame, label: str = "") -> None:
        self._write(df, label)

    def unseen(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows whose key is not yet in the table."""
        return (
            df.join(self.read().select(*key).distinct(), list(key), "left_anti")
            if self.latest()
            else df
        )

    def append_new(self, df: DataFrame, key: Sequence[str], label: str = "") -> None:
        """Append only rows with new keys, making the call idempotent."""
        self.append(self.unseen(df, key), label)

    def read(self) -> DataFrame:
        return self._load(self.committed())


class UpsertTable(VersionedTable):
    """A keyed, merge-on-read table that accepts small upserts without a full rewrite.

    ``merge`` reduces rows to one per key, and must give the same result however they are batched.
    Each upsert is stored as its own version. The table is compacted after every ``compact_after``
    upserts, which bounds the cost of a read.
    """

    _WHOLE = "whole"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: Schema,
        merge: Callable[[DataFrame], DataFrame],
        compact_after: int = 32,
    ):
        super().__init__(spark, root, schema)
        self.merge = merge
        self.compact_after = compact_after

    def _live(self) -> list[str]:
        version_dirs = self.committed()
        compacted_indexes = [
            i
            for i, path in enumerate(version_dirs)
            if f"~{self._WHOLE}~" in path[len(self.root) :]
        ]
        return version_dirs[max(compacted_indexes, default=0) :]

    def upsert(self, df: DataFrame, label: str = "") -> None:
        active_dirs = self._live()
        if len(active_dirs) >= self.compact_after:
            df = self._load(active_dirs).unionByName(self._conform(df))
            label = f"{self._WHOLE}~{label}"
        self._write(self.merge(df), label)

    def read(self) -> DataFrame:
        active_dirs = self._live()
        return (
            self.merge(self._load(active_dirs))
            if len(active_dirs) > 1
            else self._load(active_dirs)
        )


class PartitionedTable(VersionStore):
    """A table partitioned by ``key``. Republishing a key value replaces its partition.

    Partition folders are named ``<prefix>=<value>``. Values that are unsafe as file names are hashed
    in the folder name; the data files always hold the original value. Each version stores its own
    schema, so runs with different columns can be read together.
    """

    _SCHEMA_FILE = "_schema.ddl"
    _MANIFEST = "manifest"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        file_format: str = "csv",
        key: str = "run_id",
        prefix: str = "run",
    ):
        super().__init__(spark, root)
        self.file_format = file_format
        self.prefix = prefix
        key_expr = f"string({quote(key)})"
        self._folder_name = f"IF({key_expr} RLIKE {literal(_SAFE_FOLDER_NAME_PATTERN)}, {key_expr}, sha2({key_expr}, 256))"

    def folders(self) -> dict[str, str]:
        """Map each published partition's folder name, without the prefix, to its current path."""
        return self._folders_of(self.committed())

    def _folders_of(self, version_dirs: Iterable[str]) -> dict[str, str]:
        partition_prefix = f"{self.prefix}="
        return {
            name.removeprefix(partition_prefix): f"{version_dir}/{name}"
            for version_dir in version_dirs
            for name in files.list_names(self.spark, version_dir)
            if name.startswith(partition_prefix)
        }

    def publish(
        self, df: DataFrame, summary: bool = False, manifest: DataFrame | None = None
    ) -> None:
        """Write a new partition for each key in ``df``, all in one commit.

        Rebalancing coalesces a small partition into one file and splits a large one across tasks. A
        ``summary`` has only a few rows per key, so file creation dominates and is spread across all cores.
        A ``manifest`` holds per-key metadata committed with the data; pass one on every call or on none.
        """
        keyed_df = with_columns(df, **{self.prefix: self._folder_name})
        if summary:
            repartitioned_df = keyed_df.repartition(
                parallelism(self.spark), self.prefix
            )
        else:
            repartitioned_df = keyed_df.hint("rebalance", self.prefix)
        with self.draft() as version_dir:
            formats.create_writer(repartitioned_df, self.file_format).partitionBy(
                self.prefix
            ).save(version_dir)
            files.write_text(
                self.spark, f"{version_dir}/{self._SCHEMA_FILE}", ddl(dict(df.dtypes))
            )
            if manifest is not None:
                with_columns(
                    manifest, edition=literal(version_dir.rpartition("/")[2])
                ).write.parquet(f"{version_dir}/{self._MANIFEST}")

    def has_manifests(self) -> bool:
        return bool(self.latest()) and files.exists(
            self.spark, f"{self.latest()}/{self._MANIFEST}"
        )

    def manifests(self, schema: Schema) -> DataFrame:
        """Read the ``schema`` columns from all manifests, plus each row's version name (``edition``)."""
        table = VersionedTable(self.spark, self.root, {**schema, "edition": "string"})
        return table._load(
            [f"{version_dir}/{self._MANIFEST}" for version_dir in self.committed()]
        )

    def read(self, manifest_df: DataFrame | None = None) -> DataFrame:
        """Read all current partitions, or only those listed in ``manifest_df``. Requires a committed version."""
        if not self.latest():
            raise FileNotFoundError(f"nothing is published at {self.root}")
        if manifest_df is None:
            partition_dirs = list(self.folders().values())
        else:
            selected_partitions = collect_at_most(
                project(manifest_df, "edition", name=self._folder_name),
                MAX_SELECTED_PARTITIONS,
                "runs",
            )
            partition_dirs = [
                f"{self.root}/{version_name}/{self.prefix}={name}"
                for version_name, name in selected_partitions
            ]
        version_dirs = sorted(
            {self.latest(), *(path.rpartition("/")[0] for path in partition_dirs)}
        )
        schemas = {
            path: files.read_text(self.spark, f"{path}/{self._SCHEMA_FILE}")
            for path in version_dirs
        }
        paths_by_schema: dict[str, list[str]] = {
            schema: [] for schema in schemas.values()
        }
        for path in partition_dirs:
            paths_by_schema[schemas[path.rpartition("/")[0]]].append(path)
        return union(
            formats.create_reader(self.spark, self.file_format)
            .schema(schema)
            .load(paths)
            for schema, paths in paths_by_schema.items()
        )
