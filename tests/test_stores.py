import math
import random
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests import made_up
from tests.comparing import assert_same_rows
from wagewright.operators.features import add_features
from wagewright.operators.processing import count_copies, process_postings
from wagewright.plans import full_run
from wagewright.plans.full_run import run_full_analysis
from wagewright.plans.kpi_report import report_from_table
from wagewright.plans.process import process_postings_table
from wagewright.queries import cleaning
from wagewright.queries.inputs import raw_postings
from wagewright.sources import exports, folders
from wagewright.sources.tables import (
    catalog_view,
    create_dataframe,
    create_work_database,
    save_table,
)
from wagewright.sources.versioned import VersionedTable


def make_failing_df(df):
    """Return a copy of ``df`` that raises when evaluated, to simulate an interrupted job."""
    return df.repartition(2).filter(F.raise_error(F.lit("stopped")).isNull())


def test_csv_export_round_trips_arbitrary_strings(spark, tmp_path):
    # Fuzz with synthetic strings built from special characters.
    rng = random.Random(1)
    tokens = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "a",
        "#",
        "\0",
        "\ufeff",
        "\U0001f333",
        "\uffff",
    ]
    strings = [None, "", "NULL", "\\N", "007", "x" * 100_000]
    strings += ["".join(rng.choices(tokens, k=n % 5)) for n in range(3000)]
    non_string_values = [
        (math.nan, date(1, 1, 1), None),
        (-math.inf, None, datetime(2024, 1, 1, 0, 0, 0, 1)),
        (0.1 + 0.2, date.max, None),
    ]
    rows = [
        (text, *rng.choice(non_string_values), rng.choice(strings)) for text in strings
    ] + [(None,) * 5]
    df = create_dataframe(
        spark,
        rows,
        "first string, number double, day date, time timestamp_ntz, last string",
    )
    exports.write_csv(df.limit(5), str(tmp_path))
    exports.write_csv(df.repartition(3), str(tmp_path))
    assert_same_rows(exports.read_csv(spark, str(tmp_path), df.schema), rows)
    assert all(
        path.read_bytes().startswith(b"first,number,")
        for path in tmp_path.glob("*.csv")
    )


def test_parquet_export_removes_stale_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    for rows in (
        [(2020, "a"), (2021, "b")],
        [(2021, "c"), (None, "d")],
        [(None, "e")],
        [],
    ):
        df = create_dataframe(session, rows, "posting_year int, title string")
        exports.write_parquet(df, str(tmp_path), partition_by=["posting_year"])
        assert_same_rows(exports.read_parquet(session, str(tmp_path), df.schema), rows)
        assert len(list(tmp_path.glob("posting_year=*"))) == len(rows)


def test_save_table_succeeds_after_failure_and_schema_change(spark):
    table_name = f"{create_work_database(spark)}.saved"
    with pytest.raises(Exception, match="stopped"):
        save_table(make_failing_df(spark.range(5)), table_name)
    save_table(spark.range(3), table_name)
    save_table(spark.range(2).selectExpr("string(id) AS text"), table_name)
    assert_same_rows(spark.table(table_name), [("0",), ("1",)])
    assert spark.catalog.getTable(table_name).tableType == "MANAGED"


def test_failed_overwrite_preserves_existing_rows_and_leaves_no_staging_table(spark):
    database = create_work_database(spark)
    save_table(spark.range(3), f"{database}.saved")
    with pytest.raises(Exception, match="stopped"):
        save_table(make_failing_df(spark.range(5)), f"{database}.saved")
    assert spark.table(f"{database}.saved").count() == 3
    assert [
        table.name
        for table in spark.catalog.listTables(database)
        if not table.isTemporary
    ] == ["saved"]


def test_save_table_recreates_orphaned_table_but_rejects_unrelated_files(spark):
    warehouse = Path(urlparse(spark.conf.get("spark.sql.warehouse.dir")).path)
    save_table(spark.range(9), "forgotten")
    # Simulate a new session without a metastore: the directory exists but the catalog entry does not.
    spark.sql(f"ALTER TABLE forgotten SET LOCATION '{warehouse / 'elsewhere'}'")
    spark.sql("DROP TABLE forgotten")
    save_table(spark.range(2), "`Forgotten`")
    assert (
        spark.table("forgotten").count(),
        spark.catalog.getTable("forgotten").tableType,
    ) == (2, "MANAGED")
    assert len(list(warehouse.glob("forgotten.replaced-*"))) == 1

    spark.range(9).write.parquet(str(warehouse / "taken"))
    with pytest.raises(FileExistsError, match="did not write it"):
        save_table(spark.range(2), "taken")
    assert spark.read.parquet(str(warehouse / "taken")).count() == 9


@pytest.mark.parametrize(
    "query", [cleaning.drop_sparse_columns, cleaning.drop_redundant_columns]
)
def test_column_pruning_queries_write_retained_columns(
    spark, small_data, tmp_path, monkeypatch, query
):
    monkeypatch.setattr(cleaning, "new_work_folder", lambda *_: str(tmp_path))
    decisions = [row.asDict() for row in query(spark, small_data).collect()]
    retained_cols = [
        row["column_name"]
        for row in decisions
        if not row.get("dropped") and row.get("verdict", "kept") == "kept"
    ]
    assert len(retained_cols) < len(decisions)
    assert_same_rows(
        spark.read.parquet(str(tmp_path)),
        raw_postings(spark, small_data).select(retained_cols),
    )


def test_report_counts_duplicate_rows_and_raises_on_missing_column(spark, tmp_path):
    postings = add_features(
        made_up.table(spark, [made_up.make_posting(posting_date="2021-01-01")] * 2)
    )
    with catalog_view(postings) as table:
        overview = report_from_table(spark, table, str(tmp_path), current_year=2022)
    assert_same_rows(
        overview.filter("kpi = 'salary_growth'"),
        [("salary_growth", "2021", 2, 15.0, None)],
    )
    assert len(list(tmp_path.glob("*/_SUCCESS"))) == 8
    for column in ("posting_year", "job_description", "salary_level"):
        with catalog_view(postings.drop(column)) as table, pytest.raises(
            ValueError, match=column
        ):
            report_from_table(spark, table, str(tmp_path))


@pytest.mark.parametrize("write", [exports.write_parquet, exports.write_csv])
def test_export_overwrites_incomplete_export_but_not_unrelated_files(
    spark, tmp_path, write
):
    write(spark.range(3), str(tmp_path / "export"))
    (tmp_path / "export" / "_SUCCESS").unlink()
    write(spark.range(3), str(tmp_path / "export"))
    with pytest.raises(FileExistsError, match="export"):
        write(spark.range(3), str(tmp_path))
    assert (tmp_path / "export" / "_SUCCESS").exists()


def test_processing_job_standardizes_names_prunes_and_reports(spark):
    schema = "` Job ID` int, `Salary Range From` int, `Salary Range To ` int, `Post Until` date, Note string"
    rows = [(1, 10, 20, None, None)] * 2 + [
        (2, None, None, date.max, None),
        (None, 10, None, None, None),
    ]
    target = f"{create_work_database(spark)}.processed"
    with catalog_view(create_dataframe(spark, rows, schema)) as source:
        reports = [process_postings_table(spark, source, target) for _ in range(2)]
    assert reports[0] == reports[1]
    assert_same_rows(reports[0].as_table(spark), [(4, 5, 1, 1, 2, 8, "Post_Until")])
    saved_df = spark.table(target)
    assert saved_df.columns[:4] == [
        "Job_ID",
        "Salary_Range_From",
        "Salary_Range_To",
        "Note",
    ]
    assert_same_rows(
        saved_df.select(saved_df.columns[:5]),
        [(1, 10, 20, "Unknown", 15.0), (None, 10, 0, "Unknown", 5.0)],
    )


def test_processing_job_does_not_overwrite_source(spark):
    table_name = f"{create_work_database(spark)}.raw"
    save_table(made_up.table(spark, [made_up.make_posting()]), table_name)
    with pytest.raises(AnalysisException):
        process_postings_table(spark, table_name, table_name)
    assert spark.table(table_name).count() == 1


def test_full_run_overwrites_all_outputs(spark, tmp_path):
    target = f"{create_work_database(spark)}.processed"
    for rows in (
        [made_up.make_posting(job_category="Old")],
        made_up.generate_edge_case_postings(90, seed=6),
    ):
        with catalog_view(made_up.table(spark, rows)) as source:
            summary = run_full_analysis(spark, source, target, str(tmp_path))

    def read_output(path):
        return spark.read.parquet(str(tmp_path / path))

    saved_df = spark.table(target)
    assert (saved_df.count(), len(saved_df.columns)) == (
        summary.final_rows,
        summary.final_columns,
    )
    assert_same_rows(read_output("postings_parquet"), saved_df)
    assert_same_rows(
        exports.read_csv(spark, str(tmp_path / "postings_csv"), saved_df.schema),
        saved_df,
    )
    assert_same_rows(read_output("summary"), summary.as_table(spark))
    category_counts = read_output("kpis/category_pay").select(
        "job_category", "job_count"
    )
    assert_same_rows(category_counts, saved_df.groupBy("job_category").count())
    assert read_output("profile/columns").first().row_count == 90
    assert (
        len(list(tmp_path.glob("profile/*/_SUCCESS"))),
        len(list(tmp_path.glob("kpis/*/_SUCCESS"))),
    ) == (4, 8)


def test_full_run_scans_descriptions_at_most_twice_and_does_not_overwrite_source(
    spark, tmp_path
):
    source = f"{create_work_database(spark)}.raw"
    read_count = spark.sparkContext.accumulator(0)
    save_table(
        made_up.table(spark, made_up.generate_edge_case_postings(300, seed=6)).coalesce(
            1
        ),
        source,
    )

    @F.udf
    def count_reads(text):
        read_count.add(1)
        return text

    with catalog_view(
        spark.table(source).withColumn(
            "job_description", count_reads("job_description")
        )
    ) as view:
        with pytest.raises(AnalysisException, match="also being read"):
            run_full_analysis(spark, view, source, str(tmp_path))
    assert read_count.value <= 2 * 300 + 10
    assert spark.table(source).count() == 300


def test_full_run_groups_only_duplicated_rows(spark, tmp_path, monkeypatch):
    grouped_dfs = []
    monkeypatch.setattr(
        full_run, "count_copies", lambda df: grouped_dfs.append(df) or count_copies(df)
    )
    raw_df = made_up.table(
        spark,
        [
            made_up.make_posting(job_id=job_id)
            for job_id in [*range(200), 7, 7, None, None]
        ],
    )
    target = f"{create_work_database(spark)}.processed"
    with catalog_view(raw_df) as source:
        summary = run_full_analysis(spark, source, target, str(tmp_path))
    assert [df.count() for df in grouped_dfs] == [5]
    assert (summary.raw_rows, summary.duplicates_removed, summary.final_rows) == (
        204,
        3,
        201,
    )
    assert_same_rows(
        spark.table(target), process_postings(raw_df).drop(*summary.dropped_columns)
    )
    for output_df in (
        spark.table(target),
        spark.read.parquet(str(tmp_path / "postings_parquet")),
    ):
        assert {path.split(".")[-2] for path in output_df.inputFiles()} == {"zstd"}


def test_versioned_table_handles_upserts_snapshots_and_failed_write(spark, tmp_path):
    def open_table():
        return VersionedTable(spark, str(tmp_path), ["key"], max_changes=2)

    expected_states = [{}]
    for changes in ({"a": 1, None: 1}, {"b": 2}, {"b": 3, None: 3}, {}, {"a": 5}):
        changes_df = create_dataframe(spark, changes.items(), "key string, value int")
        assert open_table().upsert(changes_df)
        expected_states.append(expected_states[-1] | changes)
        assert_same_rows(open_table().read(), expected_states[-1].items())
    assert len(list(tmp_path.glob("*-snapshot-*/"))) > 1
    assert_same_rows(open_table().read(version=1), expected_states[2].items())

    with pytest.raises(Exception, match="stopped"):
        open_table().replace(make_failing_df(changes_df))
    assert not open_table().replace(changes_df, version=4)
    assert_same_rows(open_table().read(), expected_states[-1].items())
    with pytest.raises(ValueError, match="already past"):
        open_table().upsert(changes_df, version=3)
    with pytest.raises(ValueError, match="value:int, value:string"):
        open_table().upsert(changes_df.withColumn("value", F.lit("five")))
    open_table().replace(changes_df)
    assert_same_rows(open_table().read(), [("a", 5)])


def test_initially_empty_versioned_table_can_be_reopened(spark, tmp_path):
    for num_rows in (0, 2):
        VersionedTable(spark, str(tmp_path), ["id"]).upsert(spark.range(num_rows))
        assert VersionedTable(spark, str(tmp_path), ["id"]).read().count() == num_rows


def test_small_upserts_are_compacted_without_rewriting_snapshot(spark, tmp_path):
    table_dir = tmp_path / "a störe 100%"
    table = VersionedTable(spark, str(table_dir), ["id"], max_changes=2)
    for version, num_rows in enumerate([20, 3, 2, 1]):
        table.upsert(spark.range(num_rows).withColumn("set by", F.lit(version)))
    assert_same_rows(table.read(), [(key, max(3 - key, 0)) for key in range(20)])
    assert (
        len(list(table_dir.glob("*-snapshot-*/"))),
        len(list(table_dir.glob("*-merged-*/"))),
    ) == (1, 2)


def test_cluster_session_requires_shared_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=sc
    )
    assert folders.get_checkpoint_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        folders.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=sc))
