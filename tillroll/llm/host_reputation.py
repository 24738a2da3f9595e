"""Filter URLs by site reputation, estimated from labelled pages with hierarchical empirical Bayes.

A site's bad-page rate has a beta prior centred on the rate of its registered domain. The domain's prior is centred on
its public suffix, and the suffix's on the global rate. The prior strength at each level is estimated from the data.
Sites with few labels are therefore shrunk towards their parent's rate, while those with many rely on their own data.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from tillroll.llm.distributions import beta_lower_bound
from tillroll.llm.urls import (
    MULTI_LABEL_SUFFIXES,
    extract_domain_and_suffix,
    find_longest_matching_rule,
    site_name,
    url_host,
    url_path,
)
from tillroll.operators.joins import Lookup

_LEVELS = ("suffix", "domain", "site")

# Prior strength is a pseudo-count of pages. The default applies when no two siblings have labels.
_WEAKEST = 2.0
_DEFAULT_STRENGTH = 10.0
_STRONGEST = 1000.0


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Mapping[str, str] | None = None,
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    multi_label_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and site reputation for each row of ``pages``.

    ``outcomes`` has a ``url`` and a ``bad`` flag; rows with a null in either are ignored. The longest match in
    ``rules`` takes precedence. If none matches, a page is blocked when its site's bad-page rate exceeds
    ``max_bad_rate`` at the given ``confidence``. Pages default to allowed if they have no host or there are no
    outcomes. Null and duplicate page ids are preserved.
    """
    parsed_pages = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    parsed_pages = parsed_pages.withColumn("site", site_name(col("host")))
    reputation = compute_site_reputation(
        parsed_pages, outcomes, confidence, multi_label_suffixes
    )
    scored_pages = Lookup(
        reputation.select("site", "bad_rate", "bad_rate_bound")
    ).attach(parsed_pages, ["site"])
    reputation_verdict = when(col("bad_rate_bound") > max_bad_rate, "block").otherwise(
        "allow"
    )
    return scored_pages.withColumn(
        "fit", find_longest_matching_rule(col("host"), col("path"), rules or {})
    ).select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        coalesce("fit.verdict", reputation_verdict).alias("verdict"),
        "bad_rate",
        "bad_rate_bound",
    )


def compute_site_reputation(
    sites: DataFrame,
    outcomes: DataFrame,
    confidence: float = 0.95,
    multi_label_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Compute the posterior ``alpha``, ``beta``, mean ``bad_rate`` and lower ``bad_rate_bound`` per distinct ``site``."""
    domain, suffix = extract_domain_and_suffix(col("site"), multi_label_suffixes)
    hierarchy_columns = {"suffix": suffix, "domain": domain}
    labelled = outcomes.select(
        site_name(url_host("url")).alias("site"), col("bad").cast("double")
    )
    counts = (
        labelled.filter("site != '' AND bad IS NOT NULL")
        .groupBy("site")
        .agg(*_totals(lit(1.0), col("bad")))
    )
    counts = counts.withColumns(hierarchy_columns)
    levels = []
    for depth in (2, 1, 0):
        level_counts = Lookup(counts)
        strength = _estimate_prior_strength(level_counts.frame, _LEVELS[:depth])
        levels.append((_LEVELS[depth], level_counts, strength))
        # Pages within a site are correlated, so downweight them: even a large site is only one sample of its parent.
        weight = (strength + 1) / (strength + col("pages"))
        counts = level_counts.frame.groupBy(*_LEVELS[:depth]).agg(
            *_totals(weight * col("pages"), weight * col("bad"))
        )
    global_counts = counts.fillna(0).first()
    reputation = (
        sites.select("site")
        .filter("site != ''")
        .distinct()
        .withColumns(hierarchy_columns)
    )
    reputation = reputation.withColumn(
        "bad_rate", lit((global_counts.bad + 1) / (global_counts.pages + 2))
    )
    for level, level_counts, strength in reversed(levels):
        reputation = (
            level_counts.select(level, "pages", "bad")
            .attach(reputation, [level])
            .fillna(0, ["pages", "bad"])
        )
        reputation = reputation.select(
            *_LEVELS,
            (strength * col("bad_rate") + col("bad")).alias("alpha"),
            (strength * (1 - col("bad_rate")) + col("pages") - col("bad")).alias(
                "beta"
            ),
        ).withColumn("bad_rate", expr("alpha / (alpha + beta)"))
    return reputation.withColumn(
        "bad_rate_bound", beta_lower_bound(col("alpha"), col("beta"), confidence)
    )


def _totals(pages: Column, bad: Column) -> tuple[Column, Column]:
    return F.sum(pages).alias("pages"), F.sum(bad).alias("bad")


def _estimate_prior_strength(counts: DataFrame, parent_keys: Sequence[str]) -> float:
    """Estimate prior strength by the method of moments, from the binomial overdispersion of sibling rates."""
    sibling_stats = counts.groupBy(*parent_keys).agg(
        expr("count(*) - 1 AS freedom"),
        expr("sum(bad * bad / pages) - sum(bad) * sum(bad) / sum(pages) AS scatter"),
        expr("sum(bad) / sum(pages) * (1 - sum(bad) / sum(pages)) AS variance"),
        expr("sum(pages) - sum(pages * pages) / sum(pages) AS spread"),
    )
    overdispersion, max_overdispersion = (
        sibling_stats.filter("freedom > 0")
        .selectExpr(
            "sum(scatter - variance * freedom)", "sum(variance * (spread - freedom))"
        )
        .first()
    )
    if not max_overdispersion or max_overdispersion < 1e-9:
        return _DEFAULT_STRENGTH
    # Round so that floating-point summation order does not change the result between runs.
    return round(
        min(
            max(max_overdispersion / max(overdispersion, 1e-12) - 1, _WEAKEST),
            _STRONGEST,
        ),
        6,
    )
