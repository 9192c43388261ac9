"""Roster reports over the cleaned operator roster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def roster_profile(roster_clean: DataFrame) -> DataFrame:
    """Headcount and mean hourly rate (defaulted zeros included) per plant, team and skill level."""
    return roster_clean.groupBy("factory_id", "team_norm", "skill_level_norm").agg(
        F.count(F.lit(1)).alias("operators"), F.avg("hourly_rate_eur").alias("avg_hourly_rate"))


def certification_counts(roster_clean: DataFrame) -> DataFrame:
    """Distinct operators per certification code listed in the comma-separated ``certifications``."""
    codes = (roster_clean
             .select("operator_id", F.explode(F.split(F.col("certifications"), ",")).alias("__c"))
             .select("operator_id", F.trim("__c").alias("certification"))
             .where(F.col("certification") != ""))
    return codes.groupBy("certification").agg(F.count_distinct("operator_id").alias("operators"))


# Independent SQL statements (DuckDB) for the roster reports, used by the tests.

def _roster_sql(body: str) -> str:
    from shopfloor.plans.cleaning import CLEAN_ROSTER_CTE
    return f"WITH {CLEAN_ROSTER_CTE}\n{body}"


ROSTER_PROFILE_SQL = _roster_sql("""
SELECT factory_id, team_norm, skill_level_norm, COUNT(*) AS operators, AVG(hourly_rate_eur) AS avg_hourly_rate
FROM clean_operator_roster GROUP BY ALL""")

CERTIFICATION_COUNTS_SQL = _roster_sql("""
SELECT certification, COUNT(DISTINCT operator_id) AS operators FROM (
  SELECT operator_id, trim(unnest(string_split(certifications, ',')), ' ') AS certification
  FROM clean_operator_roster WHERE certifications IS NOT NULL) WHERE certification <> '' GROUP BY ALL""")
