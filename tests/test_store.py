import datetime
from pathlib import Path

from churnkeel.plans.frames import aggregate, with_columns, create_local_df
from churnkeel.sources.store import (
    JsonDocument,
    PartitionedTable,
    AppendOnlyTable,
    SnapshotTable,
    UpsertTable,
)
from churnkeel.sources.tables import read_table, table_exists
from tests.support import assert_same_rows, stop_before_commit

COUNTS_SCHEMA = {"run_id": "string", "n": "bigint"}


def counts(spark, **n: int):
    return create_local_df(
        spark,
        ({"run_id": run_id, "n": value} for run_id, value in n.items()),
        COUNTS_SCHEMA,
    )


def test_interrupted_write_preserves_previous_snapshot(spark, output):
    table = SnapshotTable(spark, output, COUNTS_SCHEMA)
    with stop_before_commit():
        table.replace(counts(spark, a=0))
    assert not table_exists(spark, output)

    table.replace(counts(spark, a=1))
    with stop_before_commit():
        table.replace(counts(spark, a=2))
    assert_same_rows(read_table(spark, output), [("a", 1)])

    table.replace(with_columns(table.read(), n="n + 10"))
    assert_same_rows(table.read(), [("a", 11)])


def test_interrupted_write_preserves_previous_document(spark, output):
    document = JsonDocument(spark, output)
    assert document.text() is None
    document.replace("old")
    with stop_before_commit():
        document.replace("new")
    assert document.text() == '"old"'


def test_append_new_skips_existing_keys(spark, output):
    table = AppendOnlyTable(spark, output, COUNTS_SCHEMA)
    assert table.read().isEmpty()
    table.append_new(counts(spark, a=1), ["run_id"])
    table.append_new(counts(spark, a=2, b=3), ["run_id"])
    assert_same_rows(table.read(), [("a", 1), ("b", 3)])


def test_upsert_results_are_consistent_across_compactions(spark, output):
    table = UpsertTable(
        spark,
        output,
        COUNTS_SCHEMA,
        lambda df: aggregate(df, ["run_id"], n="sum(n)"),
        compact_after=2,
    )
    for batch_id in range(1, 6):
        table.upsert(
            counts(spark, a=1, **{f"b{batch_id}": batch_id}), f"batch{batch_id}"
        )
        assert table.has(f"batch{batch_id}")
        assert_same_rows(
            table.read(),
            [("a", batch_id), *((f"b{i}", i) for i in range(1, batch_id + 1))],
        )
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 2


def test_republishing_run_overwrites_only_its_partition(spark, output):
    table = PartitionedTable(spark, output)
    table.publish(counts(spark, a=1, b=2))
    with stop_before_commit():
        table.publish(counts(spark, a=9, c=9))
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])

    table.publish(with_columns(counts(spark, a=3), note="'new column'"))
    assert_same_rows(table.read(), [("a", 3, "new column"), ("b", 2, None)])


def test_manifest_filter_prunes_partitions(spark, output):
    table = PartitionedTable(spark, output)
    for df in (counts(spark, a=1, b=2), counts(spark, c=3)):
        table.publish(df, manifest=df)
    pruned_df = table.read(table.manifests({"run_id": "string"}).filter("run_id = 'b'"))
    assert_same_rows(pruned_df, [("b", 2)])
    assert len(pruned_df.inputFiles()) == 1


def test_csv_round_trip_preserves_all_values(spark, output):
    # Edge-case strings that the default CSV options mishandle.
    texts = [
        None,
        "",
        " ",
        " a ",
        'say "hi", twice',
        '"',
        '""',
        "back\\slash\\",
        "two\nlines",
        "a\r\nb",
        "end\r",
        "#x",
    ]
    texts += ["null", "NA", "\t", "Caña \U0001f4f1", "x" * 50_000]
    rows = [
        {
            "text": text,
            "run_id": run_id,
            "score": 0.1 + 1e-17 * 3**i,
            "at": datetime.datetime(2025, 1, 6, 0, 0, 0, i),
        }
        for i, text in enumerate(texts)
        for run_id in ("", "../a b/é", "007", "7")
    ]
    df = create_local_df(
        spark,
        rows,
        {
            "text": "string",
            "run_id": "string",
            "score": "double",
            "at": "timestamp_ntz",
        },
    )
    table = PartitionedTable(spark, output)
    table.publish(df)
    assert len(table.folders()) == 4
    assert set(table.read().collect()) == set(df.collect())
