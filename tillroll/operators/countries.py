"""Join keys and lookups for country names, which are entered manually and spelled inconsistently."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillroll.functions.text import clean_text
from tillroll.operators.joins import Lookup
from tillroll.operators.ranking import nulls_last_order, keep_best_row

CountryMatch = Literal["exact", "normalized"]
COUNTRY_MATCHES: tuple[CountryMatch, ...] = ("exact", "normalized")


def country_key(match_mode: CountryMatch) -> Column:
    """Return the ``country`` join key: unchanged for ``exact``, or trimmed and uppercased for ``normalized``."""
    if match_mode not in COUNTRY_MATCHES:
        raise ValueError(
            f"Countries are matched in one of the ways {COUNTRY_MATCHES}, not {match_mode!r}"
        )
    return (col("country") if match_mode == "exact" else clean_text("country")).alias(
        "country"
    )


def deduplicate_country_tiers(tiers: DataFrame, match_mode: CountryMatch) -> DataFrame:
    """Deduplicate the lookup table to one row per country join key, to prevent join fan-out.

    If several spellings share a key, the one that sorts first is kept as ``listed_country``.
    """
    keyed_df = tiers.select(
        country_key(match_mode),
        col("country").alias("listed_country"),
        "tier",
        "world_region",
    )
    return keep_best_row(
        keyed_df,
        ["country"],
        nulls_last_order("listed_country", "tier", "world_region"),
    )


def join_country_tiers(
    df: DataFrame, tiers: DataFrame, match_mode: CountryMatch
) -> DataFrame:
    """Add ``tier`` and ``world_region``, null for unmatched countries. ``match_mode`` applies only to ``tiers``."""
    return Lookup(
        deduplicate_country_tiers(tiers, match_mode).drop("listed_country")
    ).attach(df, ["country"])
