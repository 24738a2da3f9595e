"""Revenue impact and purchase matching for the return lines that cleaning filters out."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tillroll.functions.money import line_total, sum_or_zero
from tillroll.operators.cleaning import is_positive, all_not_null
from tillroll.operators.joins import Lookup
from tillroll.operators.ranking import nulls_last_order, keep_best_row
from tillroll.operators.scans import add_previous_non_null, add_running_sums
from tillroll.operators.skew import repeat_rows
from tillroll.workspace import materialize

_CUSTOMER_PRODUCT_KEYS = ["customer_id", "stock_code"]


def compute_net_revenue(lines: DataFrame) -> DataFrame:
    """Compute units sold and returned, gross revenue, refunds, net revenue and return rate per product."""
    valid_lines = lines.filter(
        is_positive("unit_price")
        & all_not_null("customer_id", "description", "stock_code")
    )
    is_sale = expr("quantity > 0")
    is_return = expr("quantity < 0")
    totals = (
        valid_lines.filter("quantity != 0")
        .groupBy("stock_code")
        .agg(
            sum_or_zero("quantity", is_sale).alias("sold_units"),
            sum_or_zero(-col("quantity"), is_return).alias("returned_units"),
            sum_or_zero(line_total(), is_sale).alias("gross_revenue"),
            sum_or_zero(-line_total(), is_return).alias("refunds"),
        )
    )
    return totals.selectExpr(
        "*",
        "gross_revenue - refunds AS net_revenue",
        "try_divide(returned_units, sold_units) AS return_rate",
    )


def match_returns(lines: DataFrame) -> DataFrame:
    """As-of join each return to the customer's latest purchase of that product at or before the return, if any."""
    transactions = _get_transactions_with_returns(lines)
    deduplicated = materialize(
        transactions.groupBy(*transactions.columns).agg(count("*").alias("copies"))
    )
    purchases = keep_best_row(
        deduplicated.filter("quantity > 0"),
        [*_CUSTOMER_PRODUCT_KEYS, "invoice_date"],
        nulls_last_order("invoice_no", "-quantity"),
    )
    forward_filled = add_previous_non_null(
        purchases.union(deduplicated.filter("quantity < 0")),
        _CUSTOMER_PRODUCT_KEYS,
        ["invoice_date", expr("quantity < 0")],
        purchase=expr(
            "IF(quantity > 0, struct(invoice_no, invoice_date, quantity), NULL)"
        ),
    )
    return repeat_rows(forward_filled.filter("quantity < 0"), "copies").selectExpr(
        *_CUSTOMER_PRODUCT_KEYS,
        "invoice_no AS return_invoice",
        "invoice_date AS returned_at",
        "-quantity AS returned_units",
        "purchase.invoice_no AS purchase_invoice",
        "purchase.invoice_date AS purchased_at",
        "purchase.quantity AS purchased_units",
    )


def find_uncovered_returns(lines: DataFrame) -> DataFrame:
    """Count units returned in excess of the balance held at the time, per customer and returned product.

    Clamping the balance at zero needs no sequential pass: the total excess equals the largest deficit in the
    unclamped running balance. Purchases precede returns on ties, so quantities can be netted per timestamp.
    """
    units_by_timestamp = (
        _get_transactions_with_returns(lines)
        .groupBy(*_CUSTOMER_PRODUCT_KEYS, "invoice_date")
        .agg(
            expr("sum(greatest(quantity, 0)) AS bought"),
            expr("sum(greatest(-quantity, 0)) AS returned"),
        )
    )
    totals = (
        add_running_sums(
            units_by_timestamp,
            _CUSTOMER_PRODUCT_KEYS,
            ["invoice_date"],
            balance=expr("bought - returned"),
        )
        .groupBy(*_CUSTOMER_PRODUCT_KEYS)
        .agg(
            F.sum("bought").alias("bought_units"),
            F.sum("returned").alias("returned_units"),
            expr("greatest(-min(balance), 0) AS uncovered_units"),
        )
    )
    return totals.selectExpr(
        "*", "bought_units - returned_units + uncovered_units AS held_units"
    )


def _get_transactions_with_returns(lines: DataFrame) -> DataFrame:
    """Select purchases and returns for the small set of customer-product pairs with at least one return."""
    transactions = lines.filter(
        all_not_null(*_CUSTOMER_PRODUCT_KEYS, "invoice_date")
    ).filter("quantity != 0")
    return_keys = Lookup(
        transactions.filter("quantity < 0").select(*_CUSTOMER_PRODUCT_KEYS).distinct()
    )
    return return_keys.attach(
        transactions.select(
            *_CUSTOMER_PRODUCT_KEYS, "invoice_no", "invoice_date", "quantity"
        ),
        _CUSTOMER_PRODUCT_KEYS,
        "semi",
    )
