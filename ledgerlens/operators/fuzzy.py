"""Suggest crosswalk entries for programs that match no alias.

Program spellings and roster names are normalised (lower case, punctuation to
spaces, generic words such as ``school`` or ``elem`` dropped) and compared by
Levenshtein distance.  Comparing every program with every school would grow
with the product of the two lists; instead the search uses deletion
neighbourhoods: two strings within distance ``d`` share a string reachable by
deleting at most ``d`` characters from each.  Every name emits its deletion
variants, programs and schools meet in an equi-join on the variant, and the
exact distance is computed only for the pairs that meet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Generic words left out before names are compared.
MATCH_STOPWORDS = (
    "school",
    "elementary",
    "elem",
    "middle",
    "high",
    "k",
    "8",
    "k8",
    "academy",
    "acad",
    "early",
    "learning",
    "center",
    "elc",
    "pgm",
)


def normalise_for_matching(c: Column, stopwords: Sequence[str] = MATCH_STOPWORDS) -> Column:
    """Lower case, keep a-z and 0-9 as words, drop ``stopwords``, single spaces."""
    spaced = F.regexp_replace(F.lower(c), "[^a-z0-9]", " ")
    words = F.split(F.trim(spaced), " +")
    stop = F.array(*[F.lit(w) for w in stopwords])
    kept = F.filter(words, lambda w: (w != "") & ~F.array_contains(stop, w))
    return F.array_join(kept, " ")


def _positions(length: Column) -> Column:
    return F.when(length > 0, F.sequence(F.lit(1), length)).otherwise(F.array().cast("array<int>"))


def _without(s: Column, i: Column) -> Column:
    """``s`` without its ``i``-th character (1-based)."""
    return F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, F.length(s)))


def deletion_variants(c: Column, max_deletions: int = 2) -> Column:
    """Distinct strings obtained by deleting up to ``max_deletions`` characters."""
    level = F.array(c)
    variants = level
    for _ in range(max_deletions):
        level = F.array_distinct(
            F.flatten(F.transform(level, lambda s: F.transform(_positions(F.length(s)), lambda i: _without(s, i))))
        )
        variants = F.array_union(variants, level)
    return variants


def suggest_aliases(
    candidates: DataFrame,
    roster_names: DataFrame,
    max_distance: int = 2,
) -> DataFrame:
    """Best roster school per candidate program within ``max_distance`` edits.

    ``candidates`` has ``program`` and ``payments``; ``roster_names`` has
    ``school``.  Ties go to the smallest school name.  Candidates whose
    normalised form is empty get no suggestion.
    """
    progs = candidates.select("program", "payments", normalise_for_matching(F.col("program")).alias("p_norm")).where(
        F.col("p_norm") != ""
    )
    schools = roster_names.select("school", normalise_for_matching(F.col("school")).alias("s_norm"))
    prog_keys = progs.select(
        "program", "p_norm", F.explode(deletion_variants(F.col("p_norm"), max_distance)).alias("variant")
    )
    school_keys = schools.select(
        "school", "s_norm", F.explode(deletion_variants(F.col("s_norm"), max_distance)).alias("variant")
    )
    pairs = prog_keys.join(school_keys, "variant").select("program", "p_norm", "school", "s_norm").distinct()
    scored = pairs.select(
        "program", "school", F.levenshtein("p_norm", "s_norm").alias("distance")
    ).where(F.col("distance") <= max_distance)
    best = scored.groupBy("program").agg(F.min(F.struct("distance", "school")).alias("best"))
    return best.join(progs.select("program", "payments"), "program").select(
        "program",
        F.col("best.school").alias("school"),
        F.col("best.distance").cast("int").alias("distance"),
        F.col("payments").cast("bigint"),
    )
