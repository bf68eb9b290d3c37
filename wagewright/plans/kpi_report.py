"""KPI jobs that compute category, pay, qualification, agency, trend and skill metrics from a single table scan."""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagewright.functions.numbers import round_for_ranking
from wagewright.operators import kpis, skills
from wagewright.operators.features import MATCHED_SKILLS, matched_skills
from wagewright.operators.processing import select_processed_columns
from wagewright.operators.profiling import preview_rows
from wagewright.operators.running import rank_rows, slices_needed
from wagewright.operators.trends import CURRENT_YEAR, recent_hiring, salary_growth
from wagewright.schema import SALARY_MIDPOINT, find_column, quote, require_columns
from wagewright.sources.exports import write_results
from wagewright.sources.folders import checkpoint, stage
from wagewright.sources.tables import scan_table
from wagewright.together import run_concurrently

FEATURE_PREVIEW_COLUMNS = (
    "business_title",
    SALARY_MIDPOINT,
    "salary_range_width",
    "salary_level",
    "is_high_salary",
)

_REQUIRED_COLUMNS = tuple(
    dict.fromkeys(["agency", *kpis.TOP_JOB_COLUMNS, *FEATURE_PREVIEW_COLUMNS])
)


def run_kpi_job(raw_df: DataFrame, output: str) -> DataFrame:
    """Write each of the five ranked KPIs to its own subfolder of ``output``, and return the combined report."""
    spark = raw_df.sparkSession
    job = KpiJob.from_raw(raw_df)
    report_df, _ = run_concurrently(
        spark, job.report, lambda: write_results(spark, job.results(), output)
    )
    return report_df


def report_from_table(
    spark: SparkSession, table: str, output: str, current_year: int = CURRENT_YEAR
) -> DataFrame:
    """Compute all six KPIs from a saved processed ``table``, which is read once and left unchanged.

    Each KPI and a feature preview overwrite their own subfolder of ``output``. Returns the ``overview``.
    Raises ValueError, naming the column, if a column required by a KPI is missing.
    """
    postings = scan_table(spark, table)
    # Without this check the operators would fall back to other text columns and silently compute a different metric.
    require_columns(
        postings, "job_description", "minimum_qual_requirements", "posting_year"
    )
    job = KpiJob.from_processed(postings)
    results = job.all_results(current_year)
    overview_df, _ = run_concurrently(
        spark,
        lambda: job.overview(current_year),
        lambda: write_results(spark, results, output),
    )
    return overview_df


class KpiJob:
    """Computes a table's KPIs, as a combined report or as separate results.

    Creating the job stages the columns that the KPIs need in the shared folder, with descriptions
    reduced to their matched skills. All results are computed from the staged rows.
    """

    def __init__(self, postings: DataFrame):
        self._postings = stage(postings, "kpi-postings")

    @classmethod
    def from_raw(cls, raw_df: DataFrame) -> KpiJob:
        """Create a job from raw postings, cleaning them once. Trend results are omitted without a ``posting_date``."""
        year_columns = ["posting_year"] if find_column(raw_df, "posting_date") else []
        return cls(
            select_processed_columns(
                raw_df,
                *_REQUIRED_COLUMNS,
                *year_columns,
                kpis.find_qualification_column(raw_df),
                matched_skills(raw_df),
            )
        )

    @classmethod
    def from_processed(cls, postings: DataFrame) -> KpiJob:
        """Create a job from processed rows without deduplicating. Raises ValueError naming any missing column."""
        year_columns = ["posting_year"] if find_column(postings, "posting_year") else []
        columns = require_columns(postings, *_REQUIRED_COLUMNS, *year_columns)
        return cls(
            postings.select(
                *columns,
                kpis.find_qualification_column(postings),
                matched_skills(postings),
            )
        )

    def all_results(self, current_year: int = CURRENT_YEAR) -> dict[str, DataFrame]:
        """Return ``results`` plus a feature preview, and hiring and pay growth for the two years up to ``current_year``."""
        results = self.results() | {
            "feature_preview": preview_rows(self._postings, FEATURE_PREVIEW_COLUMNS)
        }
        return (
            results | self._recent_trends(current_year)
            if find_column(self._postings, "posting_year")
            else results
        )

    def results(self) -> dict[str, DataFrame]:
        """Return the five ranked KPIs by name, each with all its metrics and its own sort order."""
        return {
            "category_count": kpis.top_categories(self._subtotals["categories"]),
            "category_pay": kpis.salary_by_category(self._subtotals["categories"]),
            "qualification_pay": kpis.salary_by_qualification(self._postings),
            "agency_top_pay": kpis.top_job_per_agency(self._postings),
            "skill_pay": skills.salary_by_skill(self._subtotals["skills"]),
        }

    def report(self) -> DataFrame:
        """Return one row per ``kpi`` and ``label`` with its rank, posting count and salary.

        The salary is the mean midpoint, except for agencies, where it is the maximum upper bound.
        """
        pay_df = checkpoint(self._pay_per_label())
        ranked_df = rank_rows(
            self._all_entries(pay_df),
            ["kpi"],
            _order_by_score_desc(),
            "kpi_rank",
            slices_needed(pay_df, ["subject"]),
        )
        return ranked_df.selectExpr(
            "kpi", "label", "int(kpi_rank) AS kpi_rank", "job_count", "salary"
        )

    def overview(self, current_year: int = CURRENT_YEAR) -> DataFrame:
        """Return the ``report`` rows without ranks, plus recent trends. ``growth_pct`` is set only for pay growth."""
        hiring_df, growth_df = self._recent_trends(current_year).values()
        metric_columns = ("job_count", "avg_salary")
        return (
            self._all_entries(checkpoint(self._pay_per_label()))
            .selectExpr(
                "kpi", "label", "job_count", "salary", "double(NULL) AS growth_pct"
            )
            .union(
                hiring_df.selectExpr(
                    "'recent_hiring'", "agency", *metric_columns, "NULL"
                )
            )
            .union(
                growth_df.selectExpr(
                    "'salary_growth'",
                    "string(posting_year)",
                    *metric_columns,
                    "growth_pct",
                )
            )
        )

    @cached_property
    def _subtotals(self) -> dict[str, DataFrame]:
        """Pre-aggregate the low-cardinality KPIs in one pass. Excludes qualifications, which are high-cardinality free text."""
        year_grouping = (
            {"years": ["posting_year", "agency"]}
            if find_column(self._postings, "posting_year")
            else {}
        )
        return kpis.compute_pay_subtotals(
            self._postings,
            {
                "categories": ["job_category"],
                "skills": [MATCHED_SKILLS],
                **year_grouping,
            },
        )

    def _recent_trends(self, current_year: int) -> dict[str, DataFrame]:
        return {
            "recent_hiring": recent_hiring(
                self._subtotals["years"], current_year=current_year
            ),
            "salary_growth": salary_growth(self._subtotals["years"], current_year),
        }

    @staticmethod
    def _all_entries(pay_df: DataFrame) -> DataFrame:
        categories_df, qualifications_df, agencies_df, skills_df = (
            pay_df.filter(f"subject = {i}") for i in range(4)
        )
        avg_salary = F.col("avg_salary")
        max_salary = F.col("max_salary")
        kpi_dfs = [
            _build_report_rows(
                "category_count",
                categories_df,
                avg_salary,
                F.col("job_count"),
                kpis.TOP_CATEGORIES,
            ),
            _build_report_rows(
                "category_pay", categories_df, avg_salary, round_for_ranking(avg_salary)
            ),
            _build_report_rows(
                "qualification_pay",
                qualifications_df,
                avg_salary,
                round_for_ranking(avg_salary),
                kpis.TOP_QUALIFICATIONS,
            ),
            _build_report_rows("agency_top_pay", agencies_df, max_salary, max_salary),
            _build_report_rows(
                "skill_pay",
                skills_df.filter(skills.is_reportable_skill()),
                avg_salary,
                round_for_ranking(avg_salary),
            ),
        ]
        return reduce(DataFrame.unionByName, kpi_dfs)

    def _pay_per_label(self) -> DataFrame:
        """Aggregate pay by label in one pass. ``subject`` is 0 for categories, 1 qualifications, 2 agencies and 3 skills."""
        qualification_column = quote(kpis.find_qualification_column(self._postings))
        labels_expr = f"concat(array(job_category, {qualification_column}, agency), {MATCHED_SKILLS})"
        return (
            self._postings.selectExpr(
                f"posexplode({labels_expr}) AS (at, label)", *kpis.PAY_COLUMNS
            )
            .groupBy(F.expr("least(at, 3) AS subject"), "label")
            .agg(*kpis.get_measures("job_count", "avg_salary", "max_salary"))
        )


def _build_report_rows(
    kpi: str, pay_df: DataFrame, salary: Column, score: Column, top_n: int | None = None
) -> DataFrame:
    """Build the report rows for one KPI, optionally limited to the ``top_n`` by ``score``."""
    report_df = pay_df.select(
        F.lit(kpi).alias("kpi"),
        "label",
        "job_count",
        salary.alias("salary"),
        score.alias("score"),
    )
    return (
        report_df
        if top_n is None
        else report_df.orderBy(*_order_by_score_desc()).limit(top_n)
    )


def _order_by_score_desc() -> list[Column]:
    return [F.desc("score"), F.asc("label")]
