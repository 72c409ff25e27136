"""Skew-tolerant many-to-one joins, where a single join key may account for most of the rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkeel.functions.sql import literal, partition_by
from churnkeel.plans.frames import aggregate, collect_at_most, with_columns, project
from churnkeel.plans.lineage import (
    materialize,
    materialize_with_size,
    target_parallelism,
)

BROADCAST_ROWS = 200_000
BROADCAST_BYTES = 32 * 2**20


@dataclass(frozen=True)
class Lookup:
    """A materialized per-key summary whose size has been checked against the broadcast threshold."""

    frame: DataFrame
    small: bool

    @classmethod
    def stored(cls, summary: DataFrame) -> "Lookup":
        """Materialize and measure the summary, so that nothing over the byte limit is collected or broadcast."""
        df, size_bytes = materialize_with_size(summary)
        return cls(df, small=size_bytes <= BROADCAST_BYTES)

    @classmethod
    def of(cls, summary: DataFrame) -> "Lookup":
        """Like :meth:`stored`, but keep a small summary in a single in-memory partition to avoid later shuffles."""
        lookup = cls.stored(summary)
        if lookup.small:
            head = lookup.frame.coalesce(1).limit(BROADCAST_ROWS + 1).toArrow()
            if head.num_rows <= BROADCAST_ROWS and head.nbytes <= BROADCAST_BYTES:
                return cls(
                    summary.sparkSession.createDataFrame(
                        head, lookup.frame.schema
                    ).coalesce(1),
                    small=True,
                )
        return cls(lookup.frame, small=False)

    def view(self, df: DataFrame) -> "Lookup":
        """Wrap a DataFrame derived from this lookup, reusing its size check. It must be no larger than the original."""
        return Lookup(df, self.small)

    def attach(
        self, rows: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` to the summary; ``how`` must be inner or one of the left join types.

        A small summary is broadcast to avoid shuffling ``rows``. A large one uses a shuffle join
        with salted hot keys. Without join keys the summary is a single row, whose values are added
        as literal columns.
        """
        if not on:
            collected = collect_at_most(self.frame, 1, "row in a summary without keys")
            values = collected[0] if collected else dict.fromkeys(self.frame.columns)
            constants = {
                name: f"CAST({literal(values[name])} AS {dtype})"
                for name, dtype in self.frame.dtypes
            }
            return with_columns(
                rows if collected or how == "left" else rows.limit(0), **constants
            )
        if self.small:
            return rows.join(F.broadcast(self.frame), list(on), how)
        # Salting needs key counts up front, which are unavailable for a stream.
        return (
            rows.join(self.frame, list(on), how)
            if rows.isStreaming
            else salted_join(rows, self.frame, on, how)
        )

    def with_totals(self, group_cols: Sequence[str], /, **exprs: str) -> "Lookup":
        """Add the per-group sums of the named expressions to each row, dropping rows with null group keys.

        A window is used only if the summary is within the size limits.
        """
        df = self.frame.dropna(subset=list(group_cols)) if group_cols else self.frame
        if self.small:
            window = f"OVER ({partition_by(group_cols)})"
            return self.view(
                with_columns(
                    df,
                    **{name: f"sum({expr}) {window}" for name, expr in exprs.items()},
                )
            )
        totals_df = aggregate(
            df, group_cols, **{name: f"sum({expr})" for name, expr in exprs.items()}
        )
        return self.view(lookup_join(df, totals_df, group_cols))


def salted_join(
    rows: DataFrame, summary: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join, salting each hot key of ``rows`` in proportion to its row count.

    A key is hot if it has more rows than an evenly loaded task. There are thus fewer hot keys than
    tasks, which bounds both their broadcast size and the number of replicated summary rows.
    """
    on, key_counts = list(on), materialize(aggregate(rows, on, _size="count(*)"))
    rows_per_task = 1 + (
        aggregate(key_counts, [], rows="sum(_size)").first().rows or 0
    ) // target_parallelism(rows.sparkSession)
    hot_keys = F.broadcast(
        project(
            key_counts.filter(f"_size > {rows_per_task}"),
            *on,
            _salts=f"int(ceil(_size / {rows_per_task}))",
        )
    )
    # Include the partition ID in the hash so that duplicate rows are also distributed across salts.
    salted_df = with_columns(
        rows.join(hot_keys, on, "left"),
        _salt="pmod(hash(spark_partition_id(), *), coalesce(_salts, 1))",
    )
    replicated_df = with_columns(
        summary.join(hot_keys, on, "left"),
        _salt="explode(sequence(0, coalesce(_salts, 1) - 1))",
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts").hint("merge"), [*on, "_salt"], how)
        .drop("_salt")
    )


def lookup_join(
    rows: DataFrame, summary: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a per-key summary, using a broadcast join if it is small and a salted join otherwise."""
    return Lookup.of(summary).attach(rows, on, how)


def materialize_summary(summary: DataFrame) -> DataFrame:
    """Materialize an aggregated DataFrame so that its consumers do not each rescan the input."""
    return Lookup.of(summary).frame
