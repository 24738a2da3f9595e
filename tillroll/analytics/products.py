"""Product analytics: rankings, ABC classification, the product dimension and product families."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, md5

from tillroll.functions.text import clean_text
from tillroll.functions.times import month_start
from tillroll.operators.cleaning import clean_strict
from tillroll.operators.graphs import connected_components
from tillroll.operators.joins import Lookup
from tillroll.operators.metrics import TOP_PRODUCTS
from tillroll.operators.ranking import nulls_last_order, top_n_per_group
from tillroll.operators.scans import add_running_sums
from tillroll.workspace import materialize

# A product is in class A or B if higher-ranked products account for less than this percentage of total revenue.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def get_monthly_top_products(lines: DataFrame, n: int = TOP_PRODUCTS) -> DataFrame:
    """Return the top ``n`` products by revenue per country and month, with their prior-month rank and revenue.

    The prior-month rank is unbounded, but is needed for only ``n`` products per group. It is computed by
    counting higher-ranked products, which avoids sorting a country's full catalogue.
    """
    group_keys = ["country", "sale_month"]
    totals = materialize(
        clean_strict(lines, "invoice_date", "stock_code")
        .groupBy(
            "country", month_start("invoice_date").alias("sale_month"), "stock_code"
        )
        .agg(F.sum("total_price").alias("revenue"))
    )
    top_products = Lookup(
        top_n_per_group(
            totals,
            group_keys,
            nulls_last_order("-revenue", "stock_code"),
            n,
            "revenue_rank",
        )
    )
    previous_totals = totals.selectExpr(
        "country",
        "add_months(sale_month, 1) AS sale_month",
        "stock_code",
        "revenue AS previous_revenue",
    )
    products_to_rank = Lookup(
        top_products.attach(
            previous_totals, [*group_keys, "stock_code"], "semi", nulls_match=True
        )
    )
    peers = previous_totals.withColumnsRenamed(
        {"stock_code": "rival", "previous_revenue": "rival_revenue"}
    )
    ranks_at_or_above = expr(
        "IF(rival_revenue = previous_revenue, rival <= stock_code, rival_revenue > previous_revenue)"
    )
    previous_ranks = (
        products_to_rank.attach(
            peers, group_keys, "inner", condition=ranks_at_or_above, nulls_match=True
        )
        .groupBy(*group_keys, "stock_code", "previous_revenue")
        .agg(count("*").cast("int").alias("previous_rank"))
    )
    metric_cols = ("revenue_rank", "revenue", "previous_rank", "previous_revenue")
    return (
        top_products.frame.unionByName(previous_ranks, allowMissingColumns=True)
        .groupBy(*group_keys, "stock_code")
        .agg(*(F.max(name).alias(name) for name in metric_cols))
        .select(*group_keys, metric_cols[0], "stock_code", *metric_cols[1:])
    )


def classify_products_abc(lines: DataFrame) -> DataFrame:
    """Rank all products by revenue and assign class A, B or C by cumulative revenue share."""
    totals = (
        clean_strict(lines, "stock_code")
        .groupBy("stock_code")
        .agg(F.sum("total_price").alias("revenue"))
    )
    ranked = add_running_sums(
        totals, [], [-col("revenue"), "stock_code"], revenue_rank=lit(1), held="revenue"
    )
    return ranked.selectExpr(
        "stock_code",
        "revenue",
        "revenue_rank",
        "double(held) / double(held_total) AS cumulative_share",
        f"""CASE WHEN (held - revenue) * 100 < held_total * {CLASS_A_PERCENT} THEN 'A'
                 WHEN (held - revenue) * 100 < held_total * {CLASS_B_PERCENT} THEN 'B'
                 ELSE 'C' END AS abc_class""",
    )


def build_product_dimension(lines: DataFrame) -> DataFrame:
    """Build one row per cleaned stock code, with a surrogate key and its most frequent description."""
    products = (
        _aggregate_product_names(lines)
        .groupBy("stock_code")
        .agg(
            expr("min(struct(-line_count, description)).description AS description"),
            count("*").alias("name_count"),
            F.sum("line_count").alias("line_count"),
            F.min("first_sold").alias("first_sold"),
            F.max("last_sold").alias("last_sold"),
        )
    )
    return products.select(
        "stock_code", md5("stock_code").alias("product_key"), *products.columns[1:]
    )


def find_product_families(lines: DataFrame) -> DataFrame:
    """Group stock codes into connected components by shared description, with each family's size and revenue.

    Each code is linked only to the minimum code for each of its descriptions, so the edge count grows
    linearly rather than quadratically with the number of codes sharing a description.
    """
    product_names = materialize(
        _aggregate_product_names(lines).select("stock_code", "description", "revenue")
    )
    name_groups = product_names.groupBy("description").agg(
        F.min("stock_code").alias("target"), count("*").alias("codes")
    )
    edges = Lookup(name_groups.filter("codes > 1")).attach(
        product_names, ["description"], "inner"
    )
    components = connected_components(
        edges.selectExpr("stock_code AS source", "target")
    )
    family_members = materialize(
        product_names.groupBy("stock_code")
        .agg(F.sum("revenue").alias("revenue"))
        .join(components, expr("stock_code = node"), "left")
        .selectExpr(
            "stock_code", "coalesce(component, stock_code) AS family_code", "revenue"
        )
    )
    families = family_members.groupBy("family_code").agg(
        count("*").alias("family_size"), F.sum("revenue").alias("family_revenue")
    )
    return Lookup(families).attach(family_members.drop("revenue"), ["family_code"])


def _aggregate_product_names(lines: DataFrame) -> DataFrame:
    """Aggregate sales by cleaned, non-blank stock code and description, cleaning only the distinct raw pairs."""
    group_keys = ("stock_code", "description")
    raw_totals = (
        clean_strict(lines, "stock_code")
        .groupBy(*group_keys)
        .agg(
            count("*").alias("line_count"),
            F.sum("total_price").alias("revenue"),
            F.min("invoice_date").alias("first_sold"),
            F.max("invoice_date").alias("last_sold"),
        )
    )
    cleaned_totals = raw_totals.groupBy(
        *(clean_text(name).alias(name) for name in group_keys)
    ).agg(
        F.sum("line_count").alias("line_count"),
        F.sum("revenue").alias("revenue"),
        F.min("first_sold").alias("first_sold"),
        F.max("last_sold").alias("last_sold"),
    )
    # Referencing an aggregate blocks predicate pushdown, which would run the text cleaning on every order line.
    return cleaned_totals.filter(
        "least(length(stock_code), length(description), line_count) > 0"
    )
