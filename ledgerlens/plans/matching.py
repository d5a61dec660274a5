"""Jobs that help maintain the crosswalk and group peer schools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import clusters, fuzzy
from ledgerlens.plans.base_sql import with_base
from ledgerlens.plans.context import SpendingJob

# Number of peer clusters the spending profiles are grouped into.
PEER_CLUSTERS = 4


def fuzzy_alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest roster school for each scoped program that no alias matches."""
    job = SpendingJob(spark, data_dir, validate=False)
    unmatched = job.scoped.join(job.inputs.aliases.select("program"), "program", "left_anti")
    candidates = unmatched.groupBy("program").agg(F.count(F.lit(1)).alias("payments"))
    return fuzzy.suggest_aliases(candidates, job.roster.select("school").distinct())


_STOP = ", ".join(f"'{w}'" for w in fuzzy.MATCH_STOPWORDS)

# Every candidate against every school: fine for a reference check on small
# tables, which is all this SQL is for.
FUZZY_ALIAS_SUGGESTIONS_SQL = with_base(
    f"""
, cand AS (
  SELECT program, CAST(count(*) AS BIGINT) AS payments FROM scoped
  WHERE program NOT IN (SELECT program FROM program_aliases) GROUP BY program),
cn AS (
  SELECT program, payments, array_to_string(list_filter(
      string_split_regex(trim(regexp_replace(lower(program), '[^a-z0-9]', ' ', 'g')), ' +'),
      lambda w: w <> '' AND NOT list_contains([{_STOP}], w)), ' ') AS n
  FROM cand),
rn AS (
  SELECT DISTINCT school, array_to_string(list_filter(
      string_split_regex(trim(regexp_replace(lower(school), '[^a-z0-9]', ' ', 'g')), ' +'),
      lambda w: w <> '' AND NOT list_contains([{_STOP}], w)), ' ') AS n
  FROM roster),
scored AS (
  SELECT cn.program, cn.payments, rn.school, CAST(levenshtein(cn.n, rn.n) AS INTEGER) AS distance,
         row_number() OVER (PARTITION BY cn.program ORDER BY levenshtein(cn.n, rn.n), rn.school) AS pick
  FROM cn, rn WHERE cn.n <> '')
SELECT program, school, distance, payments FROM scored WHERE pick = 1 AND distance <= 2
"""
)


def school_spending_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peer cluster of each school by its normalised category ratios (k-means)."""
    return clusters.spending_clusters(SpendingJob(spark, data_dir).normalized, k=PEER_CLUSTERS)
