"""Synthetic job postings for tests: single-row factories and generators for edge-case tables."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from wagewright.schema import FEED_SCHEMA, POSTING_SCHEMA
from wagewright.sources.tables import create_dataframe

FIRST_DAY = date(2024, 11, 1)

_EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a",
    " a ",
    "A",
    "\ta",
    "a\xa0",
    "Unknown",
    "NULL",
    "\\N",
    'say "hi", \\',
    "x\r\ny",
    "x\ry\n",
    "#7",
    "007",
    "é",
    "e\u0301",
    "\U0001f333",
    "\uff5e",
    '"',
    "\ufeffa",
]
_EDGE_CASE_SALARIES = [
    None,
    math.nan,
    0.0,
    -0.0,
    -1.0,
    -60000.0,
    24.04,
    28.85,
    40000.0,
    49999.0,
    50000.0,
    60000.0,
    80000.0,
    100000.0,
    120000.0,
    160000.0,
    999999.0,
]
_EDGE_CASE_DATES = [
    None,
    "",
    "  ",
    "n/a",
    "2023-02-30",
    "2024-02-29",
    "2023-02-29",
    "0000-00-00",
    "2023-4-7",
    "2023",
    "2023-04-17x",
    " 2023-04-17 ",
    "2023-04-17T",
    "2023-12-31T23:59:59-08:00",
    "2024-01-01 09:30:00",
    "2024-01-01\n",
    "\t2024-01-01",
    "04/17/2023",
    "4/17/2023",
    "31/12/2023",
    "04/17/2024 10:00",
    "17-APR-2023",
    "2022-04-03",
    "2020-06-01",
    "2042-01-05",
    "2024-04-30",
    "2023-01-01",
    "2022-12-31 and\nmore",
]
_WORDS = [
    "Python",
    "JavaScript",
    "java",
    "maintain",
    "laws",
    "(C++)",
    "C#,",
    "ASP.NET",
    ".NET",
    "Power BI",
    "power  bi",
    "Spark SQL",
    "NoSQL",
    "A.I.",
    "machine\xa0learning",
    "MACHINE LEARNING",
    "翻訳",
    "éjava",
    "java_",
    "java²",
    "++",
    "\U0001d400java",
    "\U0001d400c++",
    "TRADUCCIÓN",
    "cloud\n",
    "rectangular",
    "T-SQL",
    "aXi.",
]
_DEGREES = ["PhD", "Doctoral or Master", "baccalaureate", "HIGH SCHOOL", "Associate"]
_CATEGORY_VARIANTS = [
    "IT & Data",
    "IT & Data",
    "IT & Data ",
    "it and data",
    "IT\xa0&\tData",
]
_VALUES_BY_COLUMN = {
    "agency": [
        None,
        "",
        "Unknown",
        "Parks",
        " Parks",
        "PARKS",
        "Water",
        "\U0001f333",
        "\uff5e",
    ],
    "posting_type": [None, "Internal", "External", " External ", "Unknown"],
    "number_of_positions": [None, 1, 2, 2**31 - 1],
    "business_title": _EDGE_CASE_TEXTS,
    "job_category": [None, " ", *_CATEGORY_VARIANTS, "Health", "Law"],
    "career_level": [None, "Trainee", "Executive "],
    "salary_range_from": _EDGE_CASE_SALARIES,
    "salary_range_to": _EDGE_CASE_SALARIES,
    "salary_frequency": [None, "Annual", "Hourly", " Daily", "hourly"],
    "work_location": [None, "1 Main St", "1 Main St ", "2 High St"],
    "minimum_qual_requirements": [None, *_DEGREES, *_EDGE_CASE_TEXTS],
    "additional_information": _EDGE_CASE_TEXTS,
    "hours_shift": [None, None, "nights"],
    "posting_date": _EDGE_CASE_DATES,
    "post_until": [None, None, None, date(2025, 1, 1)],
    "posting_updated": [None, date(2024, 1, 1), date(2024, 6, 1), date(2024, 11, 5)],
}

TERM_SCHEMA = StructType().add("term", StringType()).add("skill", StringType())
TERMS = [
    ("Java", "Java"),
    ("java", "Java"),
    ("C++", "C++"),
    (".NET", "C#"),
    ("C#", "C#"),
    ("Spark SQL", "Spark"),
    ("Spark SQL", "SQL"),
    ("SQL", "SQL"),
    ("SQL", "SQL"),
    ("A.I.", "AI"),
    ("翻訳", "Translation"),
    ("++", "Plus"),
    ("traducción", "Translation"),
    ("Power BI", "Power BI"),
    ("", "Nothing"),
    ("  ", "Nothing"),
    (" java", "Padded"),
]


def make_posting(**values) -> dict:
    """Return a valid default posting, with fields overridden by ``values``."""
    identity_defaults = {
        "job_id": 1,
        "posting_type": "External",
        "agency": "Parks",
        "job_category": "Law",
    }
    salary_and_date_defaults = {
        "salary_range_from": 10.0,
        "salary_range_to": 20.0,
        "process_date": FIRST_DAY,
    }
    return (
        dict.fromkeys(POSTING_SCHEMA.names)
        | identity_defaults
        | salary_and_date_defaults
        | values
    )


def make_feed_row(record_id: int, day_offset: int, **values) -> dict:
    """Return a feed row that arrives at noon, ``day_offset`` days after ``FIRST_DAY``."""
    arrived_at = datetime(
        FIRST_DAY.year, FIRST_DAY.month, FIRST_DAY.day, 12
    ) + timedelta(days=day_offset)
    return {"record_id": record_id, "arrived_at": arrived_at} | make_posting(**values)


def table(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType = POSTING_SCHEMA
) -> DataFrame:
    """Create a DataFrame from rows keyed by column name."""
    return create_dataframe(
        spark, [[row[name] for name in schema.names] for row in rows], schema
    )


def write_rows(
    path: Path, rows: Iterable[Mapping], schema: StructType = FEED_SCHEMA
) -> None:
    """Write the rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)


def generate_edge_case_postings(count: int, seed: int) -> list[dict]:
    """Generate postings with edge-case values in most columns.

    About a third are duplicates of a single row, and the rest include exact and near duplicates.
    """
    rng = random.Random(seed)
    rows = []
    while len(rows) < count * 2 // 3:
        job_id = rng.choice([None, -5, *range(1, 60)])
        row = make_posting(
            job_id=job_id,
            **{name: rng.choice(values) for name, values in _VALUES_BY_COLUMN.items()},
        )
        row["job_description"] = rng.choice(
            [None] + [" ".join(rng.sample(_WORDS, 4))] * 9
        )
        row["work_location_1"] = row["work_location"]
        row["process_date"] = rng.choice(
            [None, date(2042, 1, 1)] + [FIRST_DAY + timedelta(rng.randrange(40))] * 8
        )
        shifted_row = row | {
            "additional_information": None,
            "to_apply": row["additional_information"],
        }
        padded_row = row | {"business_title": f"{row['business_title']} "}
        rows += [
            row,
            *rng.choice([[], [], [], [row], [row, row], [shifted_row], [padded_row]]),
        ]
    rows += [make_posting(job_description="Python", posting_date="2024-03-03")] * (
        count - len(rows)
    )
    rng.shuffle(rows)
    return rows


def generate_edge_case_feed(count: int, seed: int) -> list[dict]:
    """Generate a seven-week edge-case feed with gaps, tied timestamps and one day of mostly missing salaries."""
    rng = random.Random(seed)
    rows = []
    for record_id, values in enumerate(generate_edge_case_postings(count, seed)):
        day_offset = rng.choice([0, 1, 2, 4, 5, 14, 15, 16, 30, 31, 45])
        row = make_feed_row(record_id, day_offset, **values)
        row["arrived_at"] += rng.choice(
            [timedelta(), timedelta(hours=-12), timedelta(hours=12, microseconds=-1)]
        )
        rows.append(
            row | {"salary_range_from": None, "salary_range_to": 0.0}
            if day_offset == 4 and record_id % 4
            else row
        )
    return rows


def write_tables(
    data_dir: Path, postings: list[dict], feed: list[dict], terms: list[tuple[str, str]]
) -> str:
    """Write the postings, feed and skill terms as Parquet files under ``data_dir`` and return its path."""
    write_rows(data_dir / "job_postings.parquet", postings, POSTING_SCHEMA)
    write_rows(data_dir / "posting_feed.parquet", feed)
    term_rows = [{"term": term, "skill": skill} for term, skill in terms]
    write_rows(data_dir / "skill_terms.parquet", term_rows, TERM_SCHEMA)
    return str(data_dir)
