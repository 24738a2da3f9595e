"""Star schema for sales across all channels: a fact table with product, customer and country dimensions.

Surrogate keys are hashes of the cleaned natural keys. They are therefore deterministic and can be computed while
writing the fact table, without a join or a shuffle. Dimensions and audits use map-side partial aggregation, so a
skewed key, such as a customer or product with a third of all sales, costs no more than any other. All three
dimensions share one scan of the sales, and all three audits share one scan of the stored facts.
"""

import uuid
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, grouping, lit, lower, unhex

from tillroll.errors import DataQualityError
from tillroll.filesystem import require_disjoint_paths
from tillroll.functions.keys import surrogate_key
from tillroll.functions.text import clean_text
from tillroll.operators.cleaning import clean_strict
from tillroll.operators.countries import join_country_tiers
from tillroll.operators.gates import check_references
from tillroll.operators.joins import Lookup
from tillroll.session import session_settings, run_concurrently
from tillroll.sinks.parquet import replace_parquet
from tillroll.sinks.warehouse import Warehouse
from tillroll.sources.lookups import read_country_tiers
from tillroll.sources.nanoseconds import (
    NANOSECONDS_AS_INTEGERS,
    read_with_microsecond_timestamps,
)
from tillroll.sources.order_records import (
    parse_records,
    read_records,
    get_rejected_records,
    get_valid_lines,
    with_decoded_escapes,
)
from tillroll.sources.tables import conform_lines, read_lines
from tillroll.workspace import materialize, scratch

FACT_TABLE = "fact_sales"

# Dimension tables, mapped to their foreign key columns in the fact table.
DIMENSION_KEYS = {
    "dim_country": "country_key",
    "dim_product": "product_key",
    "dim_customer": "customer_key",
}

# Fact row counts per foreign key. Every build stores these statistics with the star schema, outside the catalog.
_KEY_COUNTS_TABLE = "fact_sales_key_uses"

# Join customers first, while each invoice's lines are still adjacent and compress well. Join products and
# countries last to keep their wide string columns out of later shuffles.
_JOIN_ORDER = ("dim_customer", "dim_product", "dim_country")

# Fact rows consist mostly of hex digits, which Snappy cannot compress.
_COMPRESSION_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}


@scratch()
def build_sales_star(
    warehouse: Warehouse,
    web: str,
    marketplace: str,
    archive: str,
    quarantine: str,
    lookup: str | None = None,
) -> None:
    """Rebuild the star schema from the web Parquet order lines, marketplace CSV files and legacy archive.

    ``quarantine`` is overwritten with the CSV records that fail parsing. ``lookup`` provides the country tiers
    and regions. The output is deterministic for the same sources.
    """
    spark = warehouse.spark
    for source in filter(None, (web, marketplace, archive, lookup)):
        require_disjoint_paths(spark, source, warehouse.path, quarantine)
    parsed = materialize(parse_records(read_records(spark, marketplace)))
    replace_parquet(get_rejected_records(parsed), quarantine)
    with session_settings(spark, NANOSECONDS_AS_INTEGERS):
        lines_by_channel = {
            "web": read_lines(spark, web),
            "marketplace": with_decoded_escapes(get_valid_lines(parsed)),
            "archive": conform_lines(read_with_microsecond_timestamps(spark, archive)),
        }
        publish_star_schema(
            warehouse,
            build_star_schema(lines_by_channel, read_country_tiers(spark, lookup)),
        )


def build_star_schema(
    lines_by_channel: Mapping[str, DataFrame], tiers: DataFrame
) -> dict[str, DataFrame]:
    """Build the fact table and three dimensions, keyed by table name. Sales are not deduplicated.

    A product's name is its most frequent description, with ties broken in ascending order. A null stock code or
    country gets its own dimension row, so there are no orphaned facts.
    """
    sales = reduce(
        DataFrame.union,
        (
            _clean_channel_sales(channel, lines)
            for channel, lines in lines_by_channel.items()
        ),
    )
    country_key, product_key, customer_key = keys = [
        surrogate_key(natural_key).alias(key)
        for natural_key, key in (
            ("country", "country_key"),
            ("stock_code", "product_key"),
            ("customer_id", "customer_key"),
        )
    ]
    countries, name_counts, customers = _aggregate_dimension_inputs(sales)
    products = name_counts.groupBy("stock_code").agg(
        expr("min(struct(-count, description)).description AS product_name")
    )
    return {
        "dim_country": join_country_tiers(
            countries.select(country_key, "*"), tiers, "normalized"
        ),
        "dim_product": products.select(product_key, "*"),
        "dim_customer": customers.select(customer_key, "*"),
        FACT_TABLE: sales.select(
            "channel",
            "invoice_no",
            "sold_at",
            *keys,
            "quantity",
            "unit_price",
            "amount",
        ),
    }


def publish_star_schema(warehouse: Warehouse, tables: Mapping[str, DataFrame]) -> None:
    """Stage the tables and publish them only if each staged fact matches exactly one row in every dimension."""
    spark = warehouse.spark
    versioned_tables = {name: warehouse.versions(name) for name in tables}
    writes = (partial(versioned_tables[name].stage, tables[name]) for name in tables)
    with session_settings(spark, _COMPRESSION_SETTINGS):
        folders = dict(zip(tables, run_concurrently(spark, *writes)))
    staged = {
        name: versioned_tables[name].read_folders([folders[name]], tables[name].schema)
        for name in tables
    }
    stats_table = warehouse.versions(_KEY_COUNTS_TABLE)
    key_counts = _count_foreign_keys(staged[FACT_TABLE])
    counts_folder = stats_table.stage(key_counts)
    staged_key_counts = stats_table.read_folders([counts_folder], key_counts.schema)
    _check_referential_integrity(staged_key_counts, staged)
    build_id = uuid.uuid4().hex
    stats_table.commit([counts_folder], key_counts.schema, build=build_id)
    for name, table in versioned_tables.items():
        table.commit([folders[name]], tables[name].schema, build=build_id)
    for name in tables:
        warehouse.register(name)


def read_sales(warehouse: Warehouse) -> DataFrame:
    """Return the fact table joined to its three dimensions. Raises if a build was only partially committed.

    When a dimension is too large to broadcast, only sales with infrequent keys are shuffled, with the keys encoded
    as 16 bytes instead of 32 hex digits. The fact table is scanned once, plus once for each such dimension.
    """
    facts = warehouse.table(FACT_TABLE)
    keys = DIMENSION_KEYS.values()
    build_id = warehouse.versions(FACT_TABLE).notes.get("build")
    for name in DIMENSION_KEYS:
        if warehouse.versions(name).notes.get("build") != build_id:
            raise DataQualityError(
                f"{name} and {FACT_TABLE} are of different builds; build the star again"
            )
    dimensions = {name: warehouse.table(name) for name in DIMENSION_KEYS}
    stats_table = warehouse.versions(_KEY_COUNTS_TABLE)
    key_counts = (
        stats_table.read()
        if stats_table.notes == {"build": build_id}
        else _count_foreign_keys(facts)
    )
    joins = []
    for name in _JOIN_ORDER:
        key = DIMENSION_KEYS[name]
        dimension, counts = (
            df.withColumn(key, unhex(key))
            for df in (dimensions[name], _select_key_counts(key_counts, key))
        )
        joins.append((Lookup(dimension), [key], counts))
    last_lookup, last_join_keys, last_key_counts = joins.pop()
    sales = facts.withColumns({key: unhex(key) for key in keys})
    sales = last_lookup.attach_by_use(
        sales, last_join_keys, last_key_counts, weight="uses", after=joins
    )
    attribute_columns = [
        column
        for dimension in dimensions.values()
        for column in dimension.columns
        if column not in keys
    ]
    return sales.withColumns({key: lower(F.hex(key)) for key in keys}).select(
        *facts.columns, *attribute_columns
    )


def _aggregate_dimension_inputs(
    sales: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Aggregate the inputs for all three dimensions in a single scan.

    Returns the distinct countries, sale counts per stock code and description, and each customer's first purchase.
    """
    grouping_sets = [["country"], ["stock_code", "description"], ["customer_id"]]
    aggregates = materialize(
        sales.groupingSets(
            grouping_sets, "country", "stock_code", "description", "customer_id"
        ).agg(
            count("*").alias("count"),
            F.min("sold_at").alias("first_purchase"),
            (grouping("country") == 0).alias("per_country"),
            (grouping("description") == 0).alias("per_name"),
            (grouping("customer_id") == 0).alias("per_customer"),
        )
    )
    return (
        aggregates.filter("per_country").select("country"),
        aggregates.filter("per_name").select("stock_code", "description", "count"),
        aggregates.filter("per_customer").select("customer_id", "first_purchase"),
    )


def _count_foreign_keys(facts: DataFrame) -> DataFrame:
    keys = facts.unpivot([], list(DIMENSION_KEYS.values()), "key_column", "key")
    return keys.groupBy("key_column", "key").agg(count("*").alias("uses"))


def _check_referential_integrity(
    key_counts: DataFrame, tables: Mapping[str, DataFrame]
) -> None:
    """Validate the fact table's foreign keys against all dimensions in one pass."""
    table_by_key = {key: name for name, key in DIMENSION_KEYS.items()}
    foreign_keys = key_counts.replace(
        table_by_key, subset=["key_column"]
    ).withColumnRenamed("key_column", "dimension")
    primary_keys = reduce(
        DataFrame.union,
        (tables[name].select(lit(name), key) for key, name in table_by_key.items()),
    )
    check_references(
        foreign_keys,
        primary_keys.toDF("dimension", "key"),
        "key",
        col("dimension"),
        weight="uses",
    )


def _select_key_counts(key_counts: DataFrame, key: str) -> DataFrame:
    return key_counts.filter(col("key_column") == key).select(
        col("key").alias(key), "uses"
    )


def _clean_channel_sales(channel: str, lines: DataFrame) -> DataFrame:
    return clean_strict(lines).select(
        lit(channel).alias("channel"),
        "invoice_no",
        col("invoice_date").alias("sold_at"),
        *(
            clean_text(name).alias(name)
            for name in ("stock_code", "description", "country")
        ),
        "customer_id",
        "quantity",
        "unit_price",
        col("total_price").alias("amount"),
    )
