"""Extract a fixed list of skills from free text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wagewright.functions.text import contains_term
from wagewright.schema import literal, quote

# Technical skills included in reports by default.
SKILLS = (
    "Python",
    "Java",
    "SQL",
    "AWS",
    "Azure",
    "Machine Learning",
    "Data Science",
    "Cloud",
    "Kubernetes",
    "Docker",
    "AI",
    "Tableau",
    "Power BI",
    "Spark",
    "Hadoop",
    "React",
    "Angular",
)


def flag_name(skill: str) -> str:
    """Return the name of a skill's flag column, such as ``has_power_bi``."""
    return "has_" + skill.lower().replace(" ", "_")


def extract_skills(
    text_column: str, skills: Sequence[str] = SKILLS, whole_words: bool = False
) -> Column:
    """Return an array of the ``skills`` mentioned in the text (case-insensitive); empty for null text.

    Uses substring matching by default, so 'AI' matches 'maintain'. Set ``whole_words`` to match on word boundaries.
    """
    skills = list(dict.fromkeys(skills))
    if not skills or not all(skills):
        raise ValueError("Give at least one skill, and no empty ones")
    text = f"lower({quote(text_column)})"
    if whole_words:
        conditions = [
            contains_term(F.expr(text), F.lit(skill.lower())) for skill in skills
        ]
        matches = F.array(
            *[
                F.when(condition, skill).otherwise("")
                for condition, skill in zip(conditions, skills)
            ]
        )
    else:
        match_exprs = [
            f"if(contains({text}, {literal(skill.lower())}), {literal(skill)}, '')"
            for skill in skills
        ]
        matches = F.expr(f"array({', '.join(match_exprs)})")
    return F.array_remove(matches, "")
