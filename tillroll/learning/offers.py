"""Product recommendations based on clustering customers by purchase history.

The model is a mixture of multinomials fitted by hard EM, which alternates between estimating each cluster's
product distribution and reassigning each customer to the most likely cluster. Customers are then recommended
their cluster's top products. There are no pairwise customer or product comparisons, so the cost is linear in
the number of purchases, and the recommendations are still the exact top N over the whole catalogue.

All sums use integers, so the result does not depend on partitioning.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tillroll.operators.cleaning import clean_strict
from tillroll.operators.joins import Lookup
from tillroll.operators.ranking import nulls_last_order, top_n_per_group
from tillroll.operators.scans import add_running_sums
from tillroll.operators.skew import KeySalter, repeat_rows
from tillroll.workspace import materialize

# Weight of global popularity in each cluster's distribution, so that no product has zero probability.
_PREFERENCE_SMOOTHING = 0.1

# Fixed-point scale factor for summing fractions as integers.
_PRECISION = 100_000


def product_offers(
    lines: DataFrame, cutoff: date, offers: int = 10, groups: int = 16, passes: int = 3
) -> DataFrame:
    """Recommend each customer the top products that only other customers bought, using sales before ``cutoff``.

    ``score`` is the product's share of the purchases in the customer's cluster.
    """
    purchases = materialize(
        clean_strict(lines, "stock_code")
        .filter(f"invoice_date < TIMESTAMP_NTZ'{cutoff}'")
        .groupBy("customer_id", "stock_code")
        .agg(count("*").alias("sales"))
    )
    customer_salter = KeySalter(purchases, ["customer_id"])
    product_salter = KeySalter(purchases, ["stock_code"])
    # Customers with the same most-purchased product start in the same cluster.
    assignments = _assign_customer_groups(
        purchases,
        f"pmod(max(struct(sales, xxhash64(stock_code) AS draw)).draw, {groups})",
    )
    for _ in range(passes):
        weights, shares = _compute_group_preferences(
            assignments.attach(purchases, ["customer_id"], salting=customer_salter),
            groups,
        )
        log_probs = [
            f"bigint({_PRECISION} * ln({share})) AS fit_{cluster}"
            for cluster, share in enumerate(shares)
        ]
        scored = weights.select("stock_code", *log_probs).attach(
            purchases, ["stock_code"], salting=product_salter
        )
        log_likelihoods = "array({})".format(
            ", ".join(f"sum(fit_{cluster})" for cluster in range(groups))
        )
        assignments = _assign_customer_groups(
            scored,
            f"array_position({log_likelihoods}, array_max({log_likelihoods})) - 1",
        )

    scores = weights.frame.selectExpr(
        "stock_code", f"posexplode(array({', '.join(shares)})) AS (taste, score)"
    )
    cluster_rankings = add_running_sums(
        scores, ["taste"], [-col("score"), "stock_code"], place=lit(1)
    ).drop("place_total")
    # Take enough candidates to fill the recommendations even after excluding all of a customer's past purchases.
    candidate_ranks = repeat_rows(
        assignments.frame.selectExpr(
            "customer_id", "taste", f"products + {offers} AS place"
        ),
        "place",
    )
    candidates = Lookup(cluster_rankings).attach(
        candidate_ranks, ["taste", "place"], "inner"
    )
    unpurchased = candidates.join(purchases, ["customer_id", "stock_code"], "anti")
    ranked = top_n_per_group(
        unpurchased, ["customer_id"], nulls_last_order("place"), offers, "offer_rank"
    )
    return ranked.select("customer_id", "offer_rank", "stock_code", "score")


def _assign_customer_groups(purchases: DataFrame, cluster_sql: str) -> Lookup:
    """Return each customer's product count and the cluster chosen by the aggregate expression ``cluster_sql``."""
    cluster = expr(cluster_sql).cast("int").alias("taste")
    return Lookup(
        purchases.groupBy("customer_id").agg(count("*").alias("products"), cluster)
    )


def _compute_group_preferences(
    purchases: DataFrame, groups: int
) -> tuple[Lookup, list[str]]:
    """Return each product's weight per cluster, and SQL expressions for its share of each cluster's purchases.

    Purchases are down-weighted for customers who buy many products, so that a reseller cannot dominate a cluster.
    """
    weight_columns = [f"weight_{cluster}" for cluster in range(groups)]
    weighted = purchases.withColumn(
        "weight", expr(f"ceil({_PRECISION} / sqrt(products))")
    )
    per_product = weighted.groupBy("stock_code").agg(
        F.sum("weight").alias("weight"),
        *(
            expr(f"sum(IF(taste = {cluster}, weight, 0)) AS {name}")
            for cluster, name in enumerate(weight_columns)
        ),
    )
    weights = Lookup(
        per_product,
        **{
            name: expr(f"greatest(sum({name}), 1)")
            for name in ("weight", *weight_columns)
        },
    )
    smoothing_term = f"{_PREFERENCE_SMOOTHING}D * weight / {weights.measured['weight']}"
    return weights, [
        f"{1 - _PREFERENCE_SMOOTHING}D * {name} / {weights.measured[name]} + {smoothing_term}"
        for name in weight_columns
    ]
