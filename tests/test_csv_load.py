"""Test CSV loading against Python's csv module. All input files, including the malformed ones, are synthetic."""

import csv
import io
import random
import re
from collections import Counter
from contextlib import suppress
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests import made_up
from tests.comparing import assert_same_rows
from tests.stopping import delete_last_commit
from wagewright.operators import csv_records
from wagewright.operators.processing import process_postings
from wagewright.plans import csv_load
from wagewright.queries import csv_files
from wagewright.schema import POSTING_SCHEMA
from wagewright.sources.landing import write_landing_files, read_landed_files
from wagewright.sources.tables import create_dataframe, read_table
from wagewright.streaming.csv_files import CsvIngestor

SCHEMA_DDL = "job_id int, the_note string, pay double, day date"
HEADER = "Job ID,The Note,Pay,Day"


def split(text: str) -> list[list[str]]:
    csv.field_size_limit(10**7)
    # The loader treats a lone carriage return as data but the csv module ends the line, so mask it while parsing.
    masked = re.sub(r"\r(?!\n)", "\x01", text.removeprefix("\ufeff"))
    rows = csv.reader(io.StringIO(masked, newline=""))
    return [[field.replace("\x01", "\r") for field in row] for row in rows if row]


def convert(field: str, kind: str):
    if field == "" or kind == "string":
        return field or None
    if kind == "double" and re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", field):
        return float(field)
    if kind == "date" and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", field):
        return date.fromisoformat(field)
    limit = {"int": 2**31, "bigint": 2**63}.get(kind, 0)
    if re.fullmatch(r"[+-]?[0-9]+", field) and -limit <= int(field) < limit:
        return int(field)
    raise ValueError(field)


def reference_load(files, schema):
    """Return the valid records and the validation errors, the latter as (file_id, record_number, problem)."""
    valid_rows = []
    errors = []
    data_types = [column.dataType.simpleString() for column in schema]
    for file_id, text in files:
        header, *records = split(text) or [None]
        if (
            header is None
            or [name.strip().replace(" ", "_").lower() for name in header]
            != schema.names
        ):
            errors.append((file_id, 0, "bad_header" if header else "empty"))
            continue
        for record_number, fields in enumerate(records, start=1):
            if len(fields) != len(schema):
                errors.append((file_id, record_number, "wrong_length"))
                continue
            try:
                valid_rows.append((file_id, *map(convert, fields, data_types)))
            except ValueError:
                errors.append((file_id, record_number, "bad_value"))
    return valid_rows, errors


def reference_audit(files, schema):
    valid_rows, errors = reference_load(files, schema)
    counts = Counter(
        [(row[0], "good") for row in valid_rows]
        + [(file_id, error) for file_id, _, error in errors]
    )
    for file_id, _ in files:
        status = next(
            (name for name in ("empty", "bad_header") if counts[file_id, name]),
            "accepted",
        )
        record_counts = [
            counts[file_id, name] for name in ("wrong_length", "bad_value", "good")
        ]
        yield file_id, status, sum(record_counts), *record_counts


def reference_load_by_name(files):
    """Yield the valid records, in POSTING_SCHEMA column order, from files whose columns can be matched by name."""
    data_types = {
        column.name: column.dataType.simpleString() for column in POSTING_SCHEMA
    }
    for _, text in files:
        header, *records = split(text) or [[]]
        names = [name.strip().replace(" ", "_").lower() for name in header]
        if len(set(names)) == len(names) and {
            "salary_range_from",
            "salary_range_to",
        } <= set(names):
            for record in (
                dict(zip(names, fields))
                for fields in records
                if len(fields) == len(names)
            ):
                with suppress(ValueError):
                    yield [
                        convert(record.get(name, ""), data_type)
                        for name, data_type in data_types.items()
                    ]


def reference_header_mapping(files):
    for file_id, text in files:
        header = next(iter(split(text)), [])
        names = [name.strip().replace(" ", "_") for name in header]
        for position, (raw_name, name) in enumerate(zip(header, names), start=1):
            yield file_id, position, raw_name, name, sum(
                other.lower() == name.lower() for other in names
            ) > 1


@pytest.fixture(scope="module")
def odd_files():
    rng = random.Random(1)
    headers = [HEADER] * 8 + [
        "\ufeff" + HEADER,
        "\ufeff\r\n\n" + HEADER,
        ' JOB ID ,"the_note",\tpay,day',
    ]
    headers += [
        HEADER + ",",
        "Job  ID,The Note,Pay,Day",
        'a b,A_B,"c,\n""d""",,',
        " ",
        '""',
        "\n\ufeff" + HEADER,
    ]
    quoted = ['"x,y"', '"x\r\ny\n\n"', '"say ""hi"""', '"a"b', '""""']
    invalid_dates = ["2023-02-29", "2024-1-5", "0000-01-01", "2024-01-05T"]
    values = [
        [
            "1",
            "1",
            "",
            '""',
            '"2"',
            "-3",
            "+4",
            "007",
            "2147483648",
            "1.0",
            " 1",
            "1\r",
            "٣",
        ],
        ["", "NULL", " a ", "\\", '24" wide', ' "a', "a\rb", "#\0", *quoted],
        ["1.5", "1.5", "", "-.5", "5.", "1e3", "NaN", "$5", '"1,000"', "1d", "."],
        ["2024-02-29", "2024-02-29", "", '"2024-01-05"', '"2024-01-05', *invalid_dates],
    ]
    texts = [
        "",
        "\ufeff",
        "\n\r\n",
        HEADER,
        HEADER + '\n1,"' + 'a, ""b"" ' * 30000 + '",,',
    ]
    for _ in range(250):
        lines = [rng.choice(headers)]
        for _ in range(rng.randrange(7)):
            record = ",".join(rng.choice(choices) for choices in values)
            lines.append(
                rng.choice(
                    [record] * 8 + ["", " ", '""', ",,,", record + ",", record[2:]]
                )
            )
        texts.append(
            "".join(line + rng.choice(["\n", "\r\n"]) for line in lines)[
                : rng.choice([None, -1, -2, -9])
            ]
        )
    return list(enumerate(texts, start=-2))


def test_load_audit_matches_reference_for_edge_case_files(spark, odd_files):
    schema = StructType.fromDDL(SCHEMA_DDL)
    files_df = create_dataframe(spark, odd_files, "file_id long, csv_text string")
    audit_df = csv_records.build_load_audit(
        csv_records.validate_records(files_df, schema)
    )
    assert_same_rows(audit_df, reference_audit(odd_files, schema))


def test_header_names_match_reference_for_edge_case_files(spark, odd_files):
    files_df = create_dataframe(spark, odd_files, "file_id long, csv_text string")
    assert_same_rows(
        csv_records.parse_header_names(files_df), reference_header_mapping(odd_files)
    )


def test_edge_case_files_are_landed_read_and_quarantined(spark, odd_files, tmp_path):
    schema = StructType.fromDDL(SCHEMA_DDL)
    landing_dir = str(tmp_path / "länding 100%")
    quarantine_dir = str(tmp_path / "bad")
    for _ in range(2):
        write_landing_files(
            create_dataframe(spark, odd_files, "file_id long, csv_text string"),
            landing_dir,
        )
    landed_df = read_landed_files(spark, landing_dir).select("file_id", "csv_text")
    assert_same_rows(landed_df, odd_files)

    valid_rows, errors = reference_load(odd_files, schema)
    assert len(valid_rows) > 50
    assert_same_rows(
        csv_load.read_csv_postings(spark, landing_dir, quarantine_dir, schema),
        valid_rows,
    )
    assert_same_rows(
        spark.read.parquet(quarantine_dir).select(
            "file_id", "record_number", "problem"
        ),
        errors,
    )


def test_oversized_files_are_read_in_chunks(spark, odd_files, tmp_path):
    schema = StructType.fromDDL(SCHEMA_DDL)
    landing_dir = str(tmp_path / "länding 100%")
    quarantine_dir = str(tmp_path / "bad")
    texts = [text for _, text in odd_files[5:]]
    files = [
        (i, "\ufeff\n" + HEADER + "\n" + "".join(texts[i::4])) for i in range(4)
    ] + [(4, "x,y\n" * 2000)]
    write_landing_files(
        create_dataframe(spark, files, "file_id long, csv_text string"), landing_dir
    )
    assert read_landed_files(spark, landing_dir, max_whole_bytes=4000).count() > 50
    valid_rows, errors = reference_load(files, schema)
    assert_same_rows(
        csv_load.read_csv_postings(
            spark, landing_dir, quarantine_dir, schema, max_whole_bytes=4000
        ),
        valid_rows,
    )
    assert_same_rows(
        spark.read.parquet(quarantine_dir).select(
            "file_id", "record_number", "problem"
        ),
        errors,
    )


def test_every_file_is_loaded_or_quarantined(spark, tmp_path):
    files = {"1.csv": "", "3.CSV": f"{HEADER}\n3,,,", "notes.txt": "Hello"}
    files["4.csv"] = f'{HEADER}\n"{"x" * 500}",,,\n4,,,'
    (tmp_path / "in").mkdir()
    for name, text in files.items():
        (tmp_path / "in" / name).write_text(text)
    dirs = str(tmp_path / "in"), str(tmp_path / "bad")
    loaded_df = csv_load.read_csv_postings(
        spark, *dirs, StructType.fromDDL(SCHEMA_DDL), max_whole_bytes=100
    )
    assert_same_rows(loaded_df.select("file_id", "job_id"), [(3, 3), (4, 4)])
    expected_errors = [
        ("1.csv", "empty"),
        ("notes.txt", "bad_header"),
        ("4.csv", "wrong_length"),
    ]
    assert_same_rows(
        spark.read.parquet(dirs[1]).select("file_name", "problem"), expected_errors
    )


def test_stream_matches_columns_by_name_across_runs_and_batch_replay(spark, tmp_path):
    batches = [
        {
            1: "Salary Range To,Colour,Job ID,salary range from\n20,red,7,10\n20,blue,7,10\n1,2\n20,red,x,10",
            2: "",
        },
        {
            3: "job_id,salary_range_from,salary_range_to\n7,10,20\n8,,30",
            4: "Job ID,Salary Range To\n9,9",
            5: "",
        },
        {6: "Salary Range From,Salary Range To,Agency, AGENCY\n1,2,a,b"},
    ]
    ingestor = CsvIngestor(spark, str(tmp_path / "store"))
    landing_dir = tmp_path / "in"
    landing_dir.mkdir()
    for batch_index, files in enumerate(batches):
        for file_id, text in files.items():
            (landing_dir / f"{file_id}.csv").write_text(text)
        ingestor.catch_up(str(landing_dir))
        if batch_index == 0:
            delete_last_commit(tmp_path / "store" / "checkpoint")

    stored_df = ingestor.postings().select("job_id", "agency", "salary_midpoint")
    assert_same_rows(stored_df, [(7, "Unknown", 15.0), (8, "Unknown", 15.0)])
    rejected_files = [
        (2, "empty"),
        (4, "no_salary_bound"),
        (5, "empty"),
        (6, "colliding_names"),
    ]
    bad_records = [(1, "wrong_length"), (1, "bad_value")]
    assert_same_rows(
        ingestor.quarantined().select("file_id", "problem"),
        bad_records + rejected_files,
    )
    assert_same_rows(
        ingestor.files().filter("status = 'refused'").select("file_id", "problem"),
        rejected_files,
    )
    loaded_df = (
        ingestor.files()
        .filter("status = 'loaded'")
        .select("file_id", "unknown_columns", F.size("absent_columns"))
    )
    assert_same_rows(loaded_df, [(1, ["colour"], 27), (3, [], 27)])


def test_streaming_query_matches_reference(spark, medium_data):
    files = (
        read_table(spark, medium_data, "posting_files")
        .select("file_id", "csv_text")
        .collect()
    )
    expected_df = process_postings(
        create_dataframe(spark, reference_load_by_name(files), POSTING_SCHEMA)
    )
    actual_df = csv_files.stream_load_by_column_name(spark, medium_data)
    assert actual_df.dtypes == expected_df.dtypes[:31]
    assert_same_rows(actual_df, expected_df.select(actual_df.columns))


def test_quarantine_reports_file_record_and_invalid_columns(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "from-parks.csv").write_text(
        f'{HEADER}\n1,ok,2,\ntwo,"a,b",$3,\n'
    )
    csv_load.read_csv_postings(
        spark,
        str(tmp_path / "in"),
        str(tmp_path / "bad"),
        StructType.fromDDL(SCHEMA_DDL),
    )
    expected = [(None, "from-parks.csv", 2, "bad_value", "job_id,pay", 'two,"a,b",$3,')]
    assert_same_rows(spark.read.parquet(str(tmp_path / "bad")), expected)


def test_batch_queries_match_reference(spark, medium_data):
    files = (
        read_table(spark, medium_data, "posting_files")
        .select("file_id", "csv_text")
        .collect()
    )
    valid_rows, errors = reference_load(files, POSTING_SCHEMA)
    raw_df = create_dataframe(spark, [row[1:] for row in valid_rows], POSTING_SCHEMA)
    loaded_df = csv_files.read_csv_postings(spark, medium_data)
    assert loaded_df.dtypes == [("file_id", "bigint"), *raw_df.dtypes]
    assert_same_rows(loaded_df, valid_rows)
    assert_same_rows(
        csv_files.csv_load_audit(spark, medium_data),
        reference_audit(files, POSTING_SCHEMA),
    )
    quarantined_df = csv_files.csv_quarantine(spark, medium_data)
    assert_same_rows(
        quarantined_df.select("file_id", "record_number", "problem"), errors
    )
    assert_same_rows(
        csv_files.standardize_names(spark, medium_data), reference_header_mapping(files)
    )
    assert_same_rows(
        csv_files.csv_to_processed_store(spark, medium_data), process_postings(raw_df)
    )


def test_load_is_idempotent_for_duplicate_file_and_rerun(spark, tmp_path):
    row = ",".join(
        "" if value is None else str(value) for value in made_up.make_posting().values()
    )
    (tmp_path / "in").mkdir()
    for name in ("1.csv", "2.csv"):
        (tmp_path / "in" / name).write_text(
            f"{','.join(POSTING_SCHEMA.names)}\n{row}\n"
        )
        stored_df = csv_load.csv_to_processed_store(
            spark, *[str(tmp_path / subdir) for subdir in ("in", "store", "bad")]
        )
        assert_same_rows(stored_df.select("job_id", "salary_midpoint"), [(1, 15.0)])
