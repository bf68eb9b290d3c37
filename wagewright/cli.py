"""Command line: one subcommand per job, for a scheduler to call directly or through spark-submit."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wagewright import queries
from wagewright.operators.cleaning import standardize_names
from wagewright.operators.trends import CURRENT_YEAR
from wagewright.plans.csv_load import csv_to_processed_store
from wagewright.plans.dashboard import publish_dashboard_table
from wagewright.plans.explore import explore_table
from wagewright.plans.full_run import run_full_analysis
from wagewright.plans.gated_load import ValidatedStore
from wagewright.plans.kpi_report import KpiJob, report_from_table
from wagewright.plans.process import process_postings_table
from wagewright.plans.prune import prune_processed_table
from wagewright.plans.refresh import CategoryPayStore, PostingStore
from wagewright.sources.exports import write_parquet, write_results
from wagewright.sources.tables import catalog_view, scan_table
from wagewright.streaming import kpis as streaming_kpis
from wagewright.streaming.csv_files import CsvIngestor
from wagewright.streaming.late_rows import BoundedDeduplicator
from wagewright.streaming.quality import quality_metrics
from wagewright.streaming.refresh import incremental_refresh
from wagewright.streaming.runner import read_feed


def _deduplicate(feed: DataFrame, folder: str) -> DataFrame:
    deduplicator = BoundedDeduplicator(feed.sparkSession, folder)
    deduplicator.catch_up(feed)
    return deduplicator.kept()


STREAMS = {
    "postings": incremental_refresh,
    "deduplicate": _deduplicate,
    "quality": quality_metrics,
    "category-pay": streaming_kpis.salary_by_category,
    "skill-pay": streaming_kpis.salary_by_skill,
    "top-jobs": streaming_kpis.top_job_per_agency,
    "weekly-hiring": streaming_kpis.weekly_hiring,
}

_ARGUMENT_HELP = {
    "source": "raw postings: a catalog table, or a Parquet path (anything with a '/')",
    "processed": "processed postings: a catalog table, or a Parquet path",
    "target": "the managed table to create or overwrite",
    "output": "the folder to write results to",
    "store": "the folder that holds the job's stored data",
    "landing": "the folder of delivered CSV files",
    "quarantine": "the folder for refused files and bad records",
    "feed": "the folder in which Parquet files of postings arrive",
    "name": "a name for this refresh; give the same one when running it again",
    "data_dir": "the folder that holds job_postings.parquet and the other tables",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job that ``argv`` names, in the session that spark-submit configured."""
    arguments = vars(_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("wagewright").setLevel(logging.INFO)
    arguments.pop("job")(
        SparkSession.builder.appName("wagewright").getOrCreate(), **arguments
    )


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of the query modules, by name."""
    found = {}
    for topic in queries.TOPICS:
        module = importlib.import_module(f"{queries.__name__}.{topic}")
        functions = inspect.getmembers(module, inspect.isfunction)
        found |= {
            name: f
            for name, f in functions
            if f.__module__ == module.__name__ and not name.startswith("_")
        }
    return dict(sorted(found.items()))


def explore(spark: SparkSession, source: str, output: str | None) -> None:
    """Profile a raw table."""
    with _resolve_table(spark, source) as table:
        _output_results(spark, explore_table(spark, table)._asdict(), output)


def process(spark: SparkSession, source: str, target: str) -> None:
    """Clean, enrich and prune a raw table, and save it."""
    with _resolve_table(spark, source) as table:
        process_postings_table(spark, table, target).as_table(spark).show(
            truncate=False
        )


def kpis(spark: SparkSession, source: str, output: str | None) -> None:
    """Compute all KPIs of a raw table, their ranked report and a preview of the features."""
    job = KpiJob.from_raw(_read(spark, source))
    _output_results(spark, {**job.all_results(), "report": job.report()}, output)


def report(spark: SparkSession, processed: str, output: str, year: int) -> None:
    """Compute all KPIs from a saved processed table."""
    with _resolve_table(spark, processed) as table:
        report_from_table(spark, table, output, year).show(40, truncate=40)


def prune(spark: SparkSession, source: str, target: str) -> None:
    """Process a raw table and save it without sparse, constant and copied columns."""
    with _resolve_table(spark, source) as table:
        prune_processed_table(spark, table, target).show(100, truncate=False)


def dashboard(spark: SparkSession, source: str, target: str) -> None:
    """Publish postings and pay by year, agency, category and level, with all subtotals."""
    print(
        f"{publish_dashboard_table(_read(spark, source), target).count()} rows published"
    )


def analyse(spark: SparkSession, source: str, target: str, output: str) -> None:
    """Run everything: profile, process, KPIs, save and export."""
    with _resolve_table(spark, source) as table:
        run_full_analysis(spark, table, target, output).as_table(spark).show(
            truncate=False
        )


def load_csv(spark: SparkSession, landing: str, store: str, quarantine: str) -> None:
    """Validate, process and store a folder of CSV exports."""
    print(
        f"{csv_to_processed_store(spark, landing, store, quarantine).count()} postings stored"
    )


def stream_csv(spark: SparkSession, landing: str, store: str) -> None:
    """Load newly arrived CSV files, matching their columns by name, then end."""
    inbox = CsvIngestor(spark, store)
    inbox.catch_up(landing)
    inbox.files().groupBy("status", "problem").count().show()


def refresh(spark: SparkSession, source: str, store: str, name: str) -> None:
    """Merge the extract or a delivery into the store of current postings."""
    PostingStore(spark, store).merge(_read(spark, source), name)


def refresh_kpi(spark: SparkSession, source: str, store: str) -> None:
    """Merge the extract or a delivery into the stored pay per category."""
    pay = CategoryPayStore(spark, store)
    pay.merge(_read(spark, source))
    pay.current().show()


def gated_load(
    spark: SparkSession, source: str, store: str, through: date | None
) -> None:
    """Publish the sound daily deliveries of a feed and quarantine the broken ones."""
    gate = ValidatedStore(spark, store)
    gate.load(_read(spark, source), through)
    gate.verdicts().orderBy("delivery_date", ascending=False).show()


def stream(spark: SparkSession, result: str, feed: str, store: str) -> None:
    """Bring a stored result up to date with newly arrived files, then end."""
    print(
        f"{STREAMS[result](read_feed(spark, feed), store).count()} rows in the result"
    )


def query(
    spark: SparkSession, query_name: str, data_dir: str, output: str | None
) -> None:
    """Run one ready-made query over a folder of tables."""
    result = named_queries()[query_name](spark, data_dir)
    if output:
        write_parquet(result, output)
    else:
        result.show(truncate=60)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wagewright", description="Jobs over tables of job postings."
    )
    jobs = parser.add_subparsers(required=True, metavar="job")

    def add(
        job: Callable, *positionals: str, **choices: Sequence[str]
    ) -> argparse.ArgumentParser:
        command = jobs.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        for name, allowed in choices.items():
            command.add_argument(
                name,
                choices=allowed,
                metavar=name,
                help="one of: " + ", ".join(allowed),
            )
        for name in positionals:
            command.add_argument(name, help=_ARGUMENT_HELP[name.lstrip("-")])
        return command

    add(explore, "source", "--output")
    add(process, "source", "target")
    add(kpis, "source", "--output")
    reporting = add(report, "processed", "output")
    reporting.add_argument(
        "--year", type=int, default=CURRENT_YEAR, help="the year of analysis"
    )
    add(prune, "source", "target")
    add(dashboard, "source", "target")
    add(analyse, "source", "target", "output")
    add(load_csv, "landing", "store", "quarantine")
    add(stream_csv, "landing", "store")
    add(refresh, "source", "store", "name")
    add(refresh_kpi, "source", "store")
    gate = add(gated_load, "source", "store")
    gate.add_argument(
        "--through",
        type=date.fromisoformat,
        help="the last complete day, as yyyy-mm-dd",
    )
    add(stream, "feed", "store", result=list(STREAMS))
    add(query, "data_dir", "--output", query_name=list(named_queries()))
    return parser


@contextmanager
def _resolve_table(spark: SparkSession, source: str) -> Iterator[str]:
    if "/" in source:
        with catalog_view(spark.read.parquet(source)) as view:
            yield view
    else:
        yield source


def _read(spark: SparkSession, source: str) -> DataFrame:
    with _resolve_table(spark, source) as table:
        return standardize_names(scan_table(spark, table))


def _output_results(
    spark: SparkSession, results: Mapping[str, DataFrame], output: str | None
) -> None:
    if output:
        write_results(spark, results, output)
        return
    for name, result in results.items():
        print(name)
        result.show(40, truncate=40)
