"""Declarative data quality tests for the warehouse staging models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.errors import DataQualityError
from tillroll.functions.text import strip_space
from tillroll.operators import rules
from tillroll.operators.rules import ValidationRule
from tillroll.plans.staging import get_load_key_columns

# Accepted ranges, with inclusive bounds.
COUNTRY_LENGTH = (2, 50)
REVENUE_RANGE = (0, 1_000_000)
RANK_RANGE = (1, 5)
MONETARY_RANGE = (0, 10_000_000)
FREQUENCY_RANGE = (1, 10_000)


def product_rules(rank_col: str = "product_rank") -> list[ValidationRule]:
    """Return the not-null, length and range rules for ranked products."""
    return [
        rules.not_null("country"),
        rules.length_between("country", *COUNTRY_LENGTH, text=strip_space("country")),
        rules.not_null("total_revenue"),
        rules.between("total_revenue", *REVENUE_RANGE),
        rules.not_null(rank_col),
        rules.between(rank_col, *RANK_RANGE),
    ]


def customer_rules() -> list[ValidationRule]:
    """Return the not-null, uniqueness and range rules for customers."""
    return [
        rules.not_null("customer_id"),
        rules.unique("customer_id"),
        rules.not_null("country"),
        rules.not_null("monetary"),
        rules.between("monetary", *MONETARY_RANGE),
        rules.not_null("frequency"),
        rules.between("frequency", *FREQUENCY_RANGE),
    ]


def run_model_tests(products: DataFrame, customers: DataFrame) -> DataFrame:
    """Run all 15 tests on staged products and customers, and return results for every load in either model."""
    ranking_rules = [
        rules.not_negative("total_revenue"),
        rules.at_most("product_rank", RANK_RANGE[1]),
    ]
    models = {
        "products": (products, product_rules() + ranking_rules),
        "customers": (customers, customer_rules()),
    }
    return rules.count_failures(models, by=get_load_key_columns(products))


def assert_models_pass(products: DataFrame, customers: DataFrame) -> None:
    """Run all 15 tests on staged products and customers, and raise ``DataQualityError`` listing any that fail."""
    failed_tests = (
        run_model_tests(products, customers)
        .filter("NOT passed")
        .groupBy("model_name", "column_name", "test_name")
        .agg(F.sum("failures"))
        .collect()
    )
    if failed_tests:
        details = ", ".join(
            f"{model}.{column} {test} ({failure_count})"
            for model, column, test, failure_count in sorted(failed_tests)
        )
        raise DataQualityError(f"Failed data tests: {details}")
