"""Distinct counts and quantiles for national-scale summaries.

Distinct values are counted exactly, in two steps that combine within tasks. Quantiles are
estimated by sketches (Greenwald-Khanna) that merge across tasks in a fixed amount of memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from classlens.operators import anomalies, rollups
from classlens.plans.expected_sql import CORRECTED, with_ctes
from classlens.plans.inputs import corrected_adoptions, decoded_enrolment, edition_registry
from classlens.sources.tables import Tables


def approx_schools_per_isbn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct schools adopting each ISBN per edition."""
    return rollups.approx_schools_per_isbn(corrected_adoptions(Tables(spark, data_dir)))


def approx_ratio_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of participation shares per year and region."""
    t = Tables(spark, data_dir)
    return rollups.approx_ratio_quantiles(
        anomalies.participation_ratios(decoded_enrolment(t)), edition_registry(t)
    )


def approx_distinct_titles_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct titles adopted per edition and region."""
    t = Tables(spark, data_dir)
    return rollups.approx_distinct_titles_by_region(t.book_adoptions, t.school_registry)


# Exact counterparts of the estimates, which the estimates must stay close to.
EXACT_SCHOOLS_PER_ISBN_SQL = with_ctes(CORRECTED) + """
SELECT edition, isbn, count(DISTINCT school_code)::DOUBLE AS approx_schools
FROM ca GROUP BY edition, isbn"""

EXACT_DISTINCT_TITLES_BY_REGION_SQL = """
SELECT a.edition, r.region, count(DISTINCT a.title)::DOUBLE AS approx_titles
FROM book_adoptions a
LEFT JOIN (SELECT DISTINCT school_year, school_code, region FROM school_registry) r
  ON r.school_year = a.edition AND r.school_code = a.school_code
GROUP BY a.edition, r.region"""
