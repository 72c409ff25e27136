"""Ingestion tests using files on disk. The data is synthetic and includes intentionally malformed lines."""

import pytest

from churnkeel.jobs import ingest
from churnkeel.queries import deliveries, deliveries_sql
from churnkeel.sources import prediction_files
from churnkeel.sources.dictionary import read_dictionary
from churnkeel.sources.lines import read_lines
from churnkeel.sources.store import PartitionedTable
from churnkeel.sources.tables import load, read_customers
from tests import awkward
from tests.support import assert_same_rows, run_sql, stop_before_commit, write_files


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    contents = {
        "a b+c%.csv": [f"line {i} é" * (i % 7) for i in range(3000)],
        "short.txt": ["only"],
    }
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 4096)
    lines = read_lines(session, write_files(tmp_path, contents, "\r\n"))
    assert_same_rows(lines, [tuple(line.values()) for line in awkward.lines(contents)])


def test_text_file_ingest_matches_reference_sql_on_lines_table(
    spark, odd, tmp_path, output
):
    contents: dict[str, list[str]] = {}
    for line in awkward.tables()["export_lines"]:
        contents.setdefault(line["file_name"], []).append(line["line_text"])
    ingested_df = ingest.ingest_customers(
        spark, write_files(tmp_path / "in", contents), output
    )
    assert_same_rows(ingested_df, run_sql(deliveries_sql.CUSTOMER_CSV_INGEST, odd)[1])


def test_reingesting_file_overwrites_its_accepted_and_rejected_rows(
    spark, tmp_path, output
):
    first_dir = write_files(
        tmp_path / "1",
        {"a.csv": ["customer_id", "1", "x"], "b.csv": ["customer_id", "2", "3;4"]},
    )
    second_dir = write_files(
        tmp_path / "2", {"a.csv": ["customer_id", "5"], "b.txt": ["customer_id", "6"]}
    )
    ingest.ingest_customers(spark, first_dir, output)
    with stop_before_commit():
        ingest.ingest_customers(spark, second_dir, output)
    table = ingest.customer_table(spark, output)
    assert_same_rows(table.read("accepted").select("customer_id"), [(1,), (2,)])

    assert_same_rows(
        ingest.ingest_customers(spark, second_dir, output).select("customer_id"),
        [(5,), (2,)],
    )
    assert_same_rows(
        read_customers(spark, table.root).select("customer_id"), [(5,), (2,)]
    )
    rejected_df = table.read("rejected").select(
        "file_name", "line_no", "reason", "line_text"
    )
    assert_same_rows(rejected_df, [("b.csv", 3, "more fields than the header", "3;4")])


def test_ingest_raises_without_input_files(spark, tmp_path, output):
    for source in (tmp_path, tmp_path / "absent"):
        with pytest.raises(FileNotFoundError):
            ingest.ingest_customers(spark, str(source), output)


def test_reports_prediction_files_missing_labels_or_scores(
    spark, tmp_path, output, caplog
):
    ingest.ingest_predictions(
        spark, write_files(tmp_path / "in", awkward.PREDICTION_FILES), output
    )
    table = ingest.prediction_table(spark, output)
    expected = [
        ("pipe.csv", "no proba_churn column"),
        ("semicolon.csv", "no churn column"),
    ]
    assert_same_rows(prediction_files.find_incomplete_files(table.read()), expected)
    assert_same_rows(
        table.read("rejected").select("file_name", "line_no"), [("comma.csv", 8)]
    )
    assert "pipe.csv cannot be judged" in caplog.text


def test_batch_format_is_detected_from_file_extension(spark, tmp_path):
    contents = {
        "ok.CSV": ["Rev_Mean;churn;note", "1,5;1;x"],
        "bad.csv": ["churn", "1", "yes"],
        "batch.xlsx": ["?"],
    }
    input_dir = write_files(tmp_path, contents)
    assert read_customers(spark, f"{input_dir}/ok.CSV").first().asDict() == {
        "rev_mean": 1.5,
        "churn": 1,
        "note": "x",
    }
    with pytest.raises(ValueError, match="line 3: churn is no bigint"):
        read_customers(spark, f"{input_dir}/bad.csv")
    with pytest.raises(ValueError, match="unsupported format"):
        read_customers(spark, f"{input_dir}/batch.xlsx")


def test_same_named_files_in_different_directories_use_their_own_headers(
    spark, tmp_path, output
):
    contents = {
        "day=1/x.csv": ["customer_id;eqpdays", "1;100"],
        "day 2/a+b/x.csv": ["eqpdays;customer_id", "200;2"],
    }
    ingested_df = ingest.ingest_customers(
        spark, write_files(tmp_path / "in put", contents), output
    )
    expected = [("day=1/x.csv", 2, 1, 100), ("day 2/a+b/x.csv", 2, 2, 200)]
    assert_same_rows(
        ingested_df.select("file_name", "line_no", "customer_id", "eqpdays"), expected
    )


def test_infers_types_of_columns_not_in_schema(spark, tmp_path, output):
    lines = ["rev_mean;Months;share;Status;months;a.b", "1; 7 ;1;NA;x;", "2;8;0,5; on "]
    input_dir = write_files(
        tmp_path / "in", {"clean.csv": lines, "long.csv": [*lines, "1;2;3;4;5;6;7"]}
    )
    df = read_customers(spark, f"{input_dir}/clean.csv")
    expected_types = {
        "months": "bigint",
        "share": "double",
        "status_4": "string",
        "months_5": "string",
        "a.b": "double",
    }
    assert dict(df.dtypes) == {"rev_mean": "double", **expected_types}
    assert_same_rows(
        df, [(1.0, 7, 1.0, None, "x", None), (2.0, 8, 0.5, " on ", None, None)]
    )

    inferred_df = ingest.read_inferred(spark, f"{input_dir}/long.csv", output).drop(
        "file_name", "line_no"
    )
    assert (
        dict(inferred_df.dtypes) == {"rev_mean": "bigint", **expected_types}
        and inferred_df.count() == 2
    )
    rejected_df = PartitionedTable(
        spark, f"{output}/reports/overlong_lines", key="file_name", prefix="file"
    ).read()
    assert_same_rows(rejected_df.select("file_name", "line_no"), [("long.csv", 4)])


def test_fallback_batch_is_a_deterministic_sample(spark, data_dir):
    batch = deliveries.stand_in_batch(spark, data_dir)
    dataset = load(spark, data_dir, "subscribers")
    assert batch.count() == min(500, dataset.count())
    assert batch.exceptAll(dataset).isEmpty()
    assert_same_rows(deliveries.stand_in_batch(spark, data_dir), batch)


def test_read_dictionary_handles_existing_and_missing_files(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"names.csv": ["Variable;Meaning", 'area;"region; broad"']}
    )
    assert_same_rows(
        read_dictionary(spark, f"{input_dir}/names.csv"), [(1, "area", "region; broad")]
    )
    assert read_dictionary(spark, f"{input_dir}/absent.csv").isEmpty()
