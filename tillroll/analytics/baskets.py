"""Market basket analysis. A basket is the set of distinct stock codes sold on one invoice."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame

from tillroll.operators.baskets import Baskets
from tillroll.operators.cleaning import clean_strict
from tillroll.operators.graphs import pagerank
from tillroll.operators.joins import Lookup
from tillroll.operators.skew import KeySalter
from tillroll.session import run_concurrently
from tillroll.workspace import materialize


def product_pairs(lines_df: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` baskets, with confidence and lift."""
    baskets = _build_baskets(lines_df)
    pair_counts_df, product_lookup = run_concurrently(
        lines_df.sparkSession,
        lambda: materialize(baskets.frequent_pairs(min_baskets)),
        lambda: Lookup(baskets.item_counts()),
    )
    pairs_df = pair_counts_df
    for join_key in ("id", "other"):
        aliased_lookup = product_lookup.select(
            f"id AS {join_key}", f"struct(item, baskets) AS {join_key}_product"
        )
        pairs_df = aliased_lookup.attach(
            pairs_df, [join_key], "inner", salting=KeySalter(pair_counts_df, [join_key])
        )
    ordered_pairs_df = pairs_df.selectExpr(
        "least(id_product, other_product) AS a",
        "greatest(id_product, other_product) AS b",
        "baskets",
    )
    return ordered_pairs_df.selectExpr(
        "a.item AS code_a",
        "b.item AS code_b",
        "baskets AS baskets_both",
        "a.baskets AS baskets_a",
        "b.baskets AS baskets_b",
        "baskets / a.baskets AS confidence_ab",
        "baskets / b.baskets AS confidence_ba",
        f"baskets * {baskets.count}D / (double(a.baskets) * b.baskets) AS lift",
    )


def compute_product_centrality(lines_df: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph, with edges weighted by shared basket count."""
    baskets = _build_baskets(lines_df)
    ranks_df = pagerank(
        baskets.frequent_pairs(min_baskets).toDF("source", "target", "weight")
    )
    return baskets.with_names(ranks_df, "node").toDF(
        "stock_code", "neighbour_count", "strength", "score"
    )


def find_frequent_itemsets(
    lines_df: DataFrame,
    min_baskets: int = 10,
    min_support: Fraction = Fraction(2, 1000),
) -> DataFrame:
    """Return itemsets of any size that meet both the ``min_baskets`` count and the ``min_support`` fraction."""
    baskets = _build_baskets(lines_df)
    return baskets.frequent_sets(
        max(min_baskets, math.ceil(min_support * baskets.count))
    ).selectExpr(
        "array_join(items, '|') AS stock_codes",
        "size(items) AS set_size",
        "baskets AS basket_count",
        f"baskets / {baskets.count} AS support",
    )


def _build_baskets(lines_df: DataFrame) -> Baskets:
    sales_df = clean_strict(lines_df, "invoice_no", "stock_code")
    return Baskets(sales_df.selectExpr("invoice_no AS basket", "stock_code AS item"))
