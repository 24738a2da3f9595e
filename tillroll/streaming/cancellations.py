"""Detect sales that are cancelled by a matching return within 24 hours.

Either line may arrive first, and arbitrarily late, so a stream-stream join would keep every sale in state
indefinitely. Instead, earlier lines are stored in a table and each batch reads only the nearby date partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, to_date

from tillroll.functions.money import line_total
from tillroll.operators.calendar import collect_distinct_dates, date_partition_filter
from tillroll.operators.cleaning import is_sale, is_positive, all_not_null
from tillroll.operators.joins import Lookup
from tillroll.operators.skew import repeat_rows
from tillroll.sinks.versioned import VersionedTable
from tillroll.streaming.landing import Landing, has_batch

_MATCH_KEY = ["customer_id", "stock_code", "unit_price", "quantity", "sale_date"]


def spot_cancellations(landing: Landing, output: str) -> DataFrame:
    """Append every matching sale-return pair to the output table, and return the table.

    A return matches a sale if it has the same customer, product and price and the opposite quantity, and occurs
    at most 24 hours later.
    """
    pairs_table = VersionedTable(landing.spark, output)
    movements_table = VersionedTable(landing.spark, f"{output}/movements")

    def append_new_pairs(lines: DataFrame, batch_id: int) -> None:
        if not has_batch(movements_table, batch_id):
            movements_table.append(
                _select_sales_and_returns(lines), ["kind", "sale_date"], batch=batch_id
            )
        pairs_table.append(
            _find_new_matches(
                movements_table.read_last_append(),
                movements_table.read_before_last_append(),
            ),
            batch=batch_id,
        )

    landing.feed(landing.lines(), pairs_table, append_new_pairs)
    return pairs_table.read()


def _select_sales_and_returns(lines: DataFrame) -> DataFrame:
    """Select the sales and candidate cancellations from a batch of order lines."""
    is_candidate_return = (
        (col("quantity") < 0) & is_positive("unit_price") & all_not_null("customer_id")
    )
    return lines.filter(
        (is_sale() | is_candidate_return) & all_not_null("invoice_date", "stock_code")
    ).select(
        "customer_id",
        "stock_code",
        "unit_price",
        "quantity",
        "invoice_no",
        "invoice_date",
        expr("IF(quantity > 0, 'sale', 'return') AS kind"),
        to_date("invoice_date").alias("sale_date"),
    )


def _build_returns_lookup(returns: DataFrame) -> Lookup:
    """Build a lookup of returns by the join key of the sales they can cancel, on the same or the previous date."""
    return_counts = returns.groupBy(*returns.columns).agg(count("*").alias("copies"))
    return Lookup(
        return_counts.selectExpr(
            "customer_id",
            "stock_code",
            "unit_price",
            "-quantity AS quantity",
            "explode(array(sale_date, date_sub(sale_date, 1))) AS sale_date",
            "invoice_no AS return_invoice",
            "invoice_date AS returned_at",
            "copies",
        )
    )


def _match_cancellations(sales: DataFrame, returns: Lookup) -> DataFrame:
    within_24_hours = expr(
        "returned_at BETWEEN invoice_date AND invoice_date + INTERVAL 24 HOURS"
    )
    return returns.attach(
        returns.narrow(sales, _MATCH_KEY),
        _MATCH_KEY,
        "inner",
        condition=within_24_hours,
    )


def _find_new_matches(
    new_lines: DataFrame, existing_lines: DataFrame | None
) -> DataFrame:
    """Return pairs with at least one new line, so each is emitted once. Existing lines are never self-joined."""
    sales = new_lines.filter("kind = 'sale'")
    returns = _build_returns_lookup(new_lines.filter("kind = 'return'"))
    sale_date = col("sale_date")
    matched = _match_cancellations(sales, returns)
    if existing_lines is not None:
        existing_sales = existing_lines.filter("kind = 'sale'").filter(
            date_partition_filter(
                "sale_date", collect_distinct_dates(returns.frame, sale_date)
            )
        )
        existing_returns = existing_lines.filter("kind = 'return'").filter(
            date_partition_filter(
                "sale_date", collect_distinct_dates(sales, sale_date, sale_date + 1)
            )
        )
        matched = matched.union(_match_cancellations(existing_sales, returns))
        matched = matched.union(
            _match_cancellations(sales, _build_returns_lookup(existing_returns))
        )
    pairs = matched.groupBy(
        "customer_id",
        "stock_code",
        "quantity",
        line_total().alias("amount"),
        col("invoice_no").alias("sale_invoice"),
        col("invoice_date").alias("sold_at"),
        "return_invoice",
        "returned_at",
    ).agg(F.sum("copies").alias("copies"))
    return repeat_rows(pairs, "copies").drop("copies")
