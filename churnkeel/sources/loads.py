"""Storage for ingested files: typed rows, quarantined lines and a record of every file."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from churnkeel.functions.sql import is_in
from churnkeel.plans.frames import aggregate, with_columns
from churnkeel.plans.joins import lookup_join
from churnkeel.schema import Schema
from churnkeel.sources import files
from churnkeel.sources.store import VersionedTable

_PARTITION_BY_STATUS = {
    "accepted": "rows",
    "rejected": "quarantine",
    "header": "files",
    "empty": "files",
}


class IngestTable(VersionedTable):
    """Parsed lines by file. Reloading a file replaces all of its lines, both accepted and rejected.

    The ``part=rows``, ``part=quarantine`` and ``part=files`` partitions of a version are written in
    one pass and committed atomically.
    """

    def __init__(self, spark: SparkSession, root: str, columns: Schema):
        audit_columns = {
            "reason": "string",
            "line_text": "string",
            "status": "string",
            "load_no": "int",
        }
        super().__init__(
            spark,
            root,
            {"file_name": "string", "line_no": "bigint", **columns, **audit_columns},
        )

    def is_loaded(self) -> bool:
        """Return whether the folder holds ingested files rather than another kind of output."""
        names = (
            name
            for version_dir in self.committed()
            for name in files.list_names(self.spark, version_dir)
        )
        return next(names, "").startswith("part=")

    def load(self, parsed_df: DataFrame, label: str = "") -> None:
        when_clauses = " ".join(
            f"WHEN '{status}' THEN '{partition}'"
            for status, partition in _PARTITION_BY_STATUS.items()
        )
        load_df = self._conform(
            with_columns(parsed_df, load_no=str(self.next_number()))
        )
        with self.draft(label) as version_dir:
            with_columns(
                load_df, part=f"CASE status {when_clauses} END"
            ).write.partitionBy("part").parquet(version_dir)

    def read(self, *statuses: str) -> DataFrame:
        """Read the lines from each file's latest load, filtered by ``statuses`` if given."""
        version_dirs = self.committed()
        lines_df = self._stored(version_dirs, statuses or tuple(_PARTITION_BY_STATUS))
        if len(version_dirs) > 1:
            latest_loads_df = aggregate(
                self._stored(version_dirs, ["header"]),
                ["file_name"],
                load_no="max(load_no)",
            )
            lines_df = lookup_join(
                lines_df, latest_loads_df, ["file_name", "load_no"], "left_semi"
            )
        return lines_df.drop("load_no")

    def read_last_load(self, *statuses: str) -> DataFrame:
        """Like :meth:`read`, but limited to the files in the most recent load."""
        return self._stored(
            self.committed()[-1:], statuses or tuple(_PARTITION_BY_STATUS)
        ).drop("load_no")

    def _stored(
        self, version_dirs: Sequence[str], statuses: Sequence[str]
    ) -> DataFrame:
        partition_names = {
            f"part={_PARTITION_BY_STATUS[status]}" for status in statuses
        }
        partition_dirs = [
            f"{version_dir}/{name}"
            for version_dir in version_dirs
            for name in files.list_names(self.spark, version_dir)
            if name in partition_names
        ]
        return self._load(partition_dirs).filter(is_in("status", statuses))
