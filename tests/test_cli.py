import pytest

from tests import made_up
from wagewright.cli import main, named_queries
from wagewright.sources.tables import create_work_database


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in named_queries().values())


def test_rejects_unknown_query_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        main(["query", "raw_postings", "anywhere"])
    assert "salary_by_category" in capsys.readouterr().err


def test_query_prints_results_or_writes_parquet(spark, small_data, tmp_path, capsys):
    main(["query", "top_categories", small_data])
    assert "number_of_postings" in capsys.readouterr().out
    main(["query", "top_categories", small_data, "--output", str(tmp_path)])
    assert spark.read.parquet(str(tmp_path)).count() == 10


def test_jobs_accept_path_or_table_name(spark, small_data, capsys):
    target_table = f"{create_work_database(spark)}.processed"
    main(["process", f"{small_data}/job_postings.parquet", target_table])
    assert "post_until" in capsys.readouterr().out
    main(["explore", target_table])
    assert "salary_midpoint" in capsys.readouterr().out


def test_incremental_jobs(spark, tmp_path, capsys):
    input_dir = str(tmp_path / "inbox")
    made_up.write_rows(
        tmp_path / "inbox" / "a.parquet",
        [made_up.make_feed_row(1, 0), made_up.make_feed_row(2, 1)],
    )
    main(["stream", "deduplicate", input_dir, str(tmp_path / "stream")])
    assert "1 rows" in capsys.readouterr().out
    main(["gated-load", input_dir, str(tmp_path / "gate"), "--through", "2024-11-01"])
    stdout = capsys.readouterr().out
    assert "2024-11-01" in stdout and "2024-11-02" not in stdout
    main(["refresh", input_dir, str(tmp_path / "store"), "monday"])
    main(["refresh-kpi", input_dir, str(tmp_path / "store")])
    assert "Law" in capsys.readouterr().out
