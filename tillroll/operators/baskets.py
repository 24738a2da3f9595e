"""Exact item co-occurrence counts and frequent itemset mining for baskets of any size."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
)

from tillroll.operators.joins import Lookup
from tillroll.operators.ranking import nulls_last_order, top_n_per_group
from tillroll.operators.skew import (
    PARTS_PER_TASK,
    KeySalter,
    get_shuffle_partitions,
    repartition_by_keys,
)
from tillroll.session import run_concurrently
from tillroll.workspace import materialize, materialize_with_metrics

# Maximum number of items paired within one row. Larger baskets use a separate code path with the same result.
BLOCK_ITEMS = 1000

_SUFFIX_IDS_EXPR = "slice(ids, place + 2, size(ids))"


class Baskets:
    """Baskets encoded for co-occurrence counting, from ``basket, item`` rows that may contain duplicates.

    Item ids are assigned in ascending order of frequency. An item is only combined with higher ids, so the most
    frequent items generate the fewest combinations per basket.
    """

    def __init__(self, df: DataFrame, block_items: int = BLOCK_ITEMS):
        self._block_items = block_items
        line_count = count("*").alias("lines")
        items_df = df.groupBy("item").agg(line_count).orderBy("lines", "item")
        self._items, (sizes_df, metrics) = run_concurrently(
            df.sparkSession,
            lambda: Lookup(
                items_df.withColumn("id", monotonically_increasing_id()),
                lines=F.sum("lines"),
            ),
            lambda: materialize_with_metrics(
                df.groupBy("basket").agg(line_count),
                count=count("*"),
                largest=F.max("lines"),
            ),
        )
        self.count: int = metrics["count"]
        self._lines: int = self._items.measured["lines"] or 1
        regular_df, oversized_df = df, None
        if self.count and metrics["largest"] > block_items:
            regular_df, oversized_df = _split_oversized_baskets(
                df, sizes_df, block_items
            )
        id_lookup = self._items.select("item", "id")
        self._ordinary = materialize(
            _collect_item_ids(id_lookup.attach(regular_df, ["item"]), "basket").select(
                "ids"
            )
        )
        self._oversized = (
            None
            if oversized_df is None
            else materialize(id_lookup.attach(oversized_df, ["item"]).drop("item"))
        )

    def with_names(self, df: DataFrame, column: str) -> DataFrame:
        """Replace the item ids in ``column`` with the original item values."""
        joined_df = self._items.select(f"id AS {column}", "item AS _item").attach(
            df, [column], "inner"
        )
        return joined_df.withColumn(column, col("_item")).drop("_item")

    def item_counts(self) -> DataFrame:
        """Return each ``item`` with its ``id`` and the number of ``baskets`` that contain it."""
        ids_df = self._ordinary.selectExpr("explode(ids) AS id")
        if self._oversized is not None:
            ids_df = ids_df.union(self._oversized.select("id"))
        counts_df = ids_df.groupBy("id").agg(count("*").alias("baskets"))
        return self.with_names(counts_df.withColumn("item", col("id")), "item")

    def frequent_pairs(self, min_baskets: int) -> DataFrame:
        """Return the pairs ``id < other`` found in at least ``min_baskets`` baskets, with the count in ``baskets``.

        Regular baskets use the stripes pattern (Lin and Dyer, 2010): an item's co-occurring items are shuffled
        as arrays to one task and counted there, so infrequent pairs are never shuffled or materialized. The
        stripes of hot items are salted across several tasks.

        Oversized baskets mostly avoid pair generation, because each item skips the ``min_baskets - 1`` largest
        that contain it. A frequent pair is still generated from its smallest shared basket, and the skipped
        baskets are then probed to complete its count. Pairs that could not reach the threshold even with those
        baskets are pruned before materialization.
        """
        counts_df = self._count_stripes(min_baskets)
        if self._oversized is not None:
            skipped_df = top_n_per_group(
                self._oversized,
                ["id"],
                nulls_last_order("-size", "basket"),
                min_baskets - 1,
                "place",
            )
            retained_df = materialize(
                self._oversized.join(skipped_df, ["basket", "id"], "anti")
            )
            partial_counts_df = _sum_pair_counts(
                counts_df.union(_count_pairs_by_block(retained_df, self._block_items))
            )
            candidates_df = materialize(
                _filter_candidate_pairs(
                    partial_counts_df, retained_df, skipped_df, min_baskets
                )
            )
            counts_df = candidates_df.drop("possible").union(
                _missed_meetings(candidates_df, self._oversized)
            )
        return _sum_pair_counts(counts_df).filter(col("baskets") >= min_baskets)

    def frequent_sets(self, min_baskets: int) -> DataFrame:
        """Return every sorted itemset of two or more ``items`` found in at least ``min_baskets`` ``baskets``.

        As in Apriori (Agrawal and Srikant, 1994), itemsets grow by one item per pass and only occurrences of
        frequent itemsets are extended. Each pass is a partial aggregation followed by one shuffle, so a hot
        item's baskets are never collected in one task as they are in a conditional FP-tree. Infrequent items are
        pruned from oversized baskets first; at support ``s``, at most the mean basket size divided by ``s`` remain.
        """
        min_frequent_id = (
            self._items.frame.filter(col("lines") >= min_baskets)
            .agg(F.min("id"))
            .first()[0]
        )
        is_frequent = col("id") >= lit(min_frequent_id)
        baskets_df = self._ordinary
        if self._oversized is not None:
            baskets_df = baskets_df.union(
                _collect_item_ids(self._oversized.filter(is_frequent), "basket").select(
                    "ids"
                )
            )
        itemsets_df = _mine_frequent_itemsets(
            self._items.frame.filter(is_frequent).selectExpr(
                "id AS stem", "array(id) AS members"
            ),
            _explode_items(baskets_df)
            .filter(is_frequent)
            .selectExpr("id AS stem", f"{_SUFFIX_IDS_EXPR} AS ids"),
            min_baskets,
        )
        return (
            self.with_names(itemsets_df.withColumn("item", explode("members")), "item")
            .groupBy("members", "baskets")
            .agg(sort_array(collect_list("item")).alias("items"))
            .select("items", "baskets")
        )

    def _count_stripes(self, min_baskets: int) -> DataFrame:
        """Compute partial pair counts for regular baskets, pruning pairs that cannot reach ``min_baskets``."""
        salts_per_line = (
            PARTS_PER_TASK
            * get_shuffle_partitions(self._ordinary.sparkSession)
            / self._lines
        )
        stripes_df = (
            _explode_items(self._ordinary)
            .filter("place + 1 < size(ids)")
            .selectExpr("id", f"{_SUFFIX_IDS_EXPR} AS ids")
        )
        stripes_df = self._items.select(
            "id", f"ceil(lines * {salts_per_line!r}D) AS parts"
        ).attach(stripes_df, ["id"])
        oversized_count_expr = "0"
        if self._oversized is not None:
            stripes_df = Lookup(self._oversized.groupBy("id").count()).attach(
                stripes_df, ["id"]
            )
            oversized_count_expr = "coalesce(count, 0)"
        stripes_df = stripes_df.selectExpr(
            "id",
            "ids",
            "IF(parts > 1, pmod(xxhash64(spark_partition_id(), ids), parts), 0) AS part",
            f"IF(parts > 1, 1, {min_baskets} - {oversized_count_expr}) AS needed",
        )
        # Sorting keeps an item's counters adjacent, so the aggregation stays within the CPU cache.
        return (
            repartition_by_keys(stripes_df, "id", "part")
            .sortWithinPartitions("id")
            .withColumn("other", explode("ids"))
            .groupBy("id", "other", "part", "needed")
            .agg(count("*").alias("baskets"))
            .filter("baskets >= needed")
            .drop("part", "needed")
        )


def _split_oversized_baskets(
    df: DataFrame, lines: DataFrame, max_items: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into baskets with up to ``max_items`` distinct items, and any larger baskets with their ``size``."""
    large_lookup = Lookup(lines.filter(col("lines") > max_items).select("basket"))
    distinct_df = materialize(large_lookup.attach(df, ["basket"], "semi").distinct())
    oversized_lookup = Lookup(
        distinct_df.groupBy("basket")
        .agg(count("*").alias("size"))
        .filter(col("size") > max_items)
    )
    regular_df = large_lookup.attach(df, ["basket"], "anti").union(
        oversized_lookup.attach(distinct_df, ["basket"], "anti")
    )
    return regular_df, (
        oversized_lookup.attach(distinct_df, ["basket"], "inner")
        if oversized_lookup.rows
        else None
    )


def _collect_item_ids(df: DataFrame, *keys: str) -> DataFrame:
    return (
        repartition_by_keys(df, *keys)
        .groupBy(*keys)
        .agg(sort_array(collect_set("id")).alias("ids"))
    )


def _explode_items(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", "posexplode(ids) AS (place, id)")


def _sum_pair_counts(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("id", "other").agg(F.sum("baskets").alias("baskets"))


def _mine_frequent_itemsets(
    prefixes_df: DataFrame, occurrences_df: DataFrame, min_baskets: int
) -> DataFrame:
    """Return the ``members`` and ``baskets`` count of every frequent itemset that extends the given prefixes.

    A prefix is an itemset identified by ``stem``. An occurrence is a prefix in one basket, with that basket's
    higher item ``ids``.
    """
    levels = []
    while True:
        extended_df = _explode_items(occurrences_df)
        frequent_lookup = Lookup(
            extended_df.groupBy("stem", "id")
            .agg(count("*").alias("baskets"))
            .filter(col("baskets") >= min_baskets)
            .join(prefixes_df, "stem")
            .withColumn("members", expr("array_append(members, id)"))
            .withColumn("set_id", monotonically_increasing_id())
        )
        levels.append(frequent_lookup.frame.select("members", "baskets"))
        # A frequent itemset of size k + 1 requires k + 1 frequent subsets of size k.
        if frequent_lookup.rows < len(levels) + 2:
            return reduce(DataFrame.union, levels)
        extendable_df = extended_df.filter("place + 1 < size(ids)")
        matched_df = frequent_lookup.select("stem", "id", "set_id").attach(
            extendable_df, ["stem", "id"], "inner"
        )
        occurrences_df = materialize(
            matched_df.selectExpr("set_id AS stem", f"{_SUFFIX_IDS_EXPR} AS ids")
        )
        prefixes_df = frequent_lookup.frame.selectExpr("set_id AS stem", "members")


def _count_pairs_by_block(df: DataFrame, block_items: int) -> DataFrame:
    """Generate pairs by hashing each oversized basket's retained items into blocks and distributing the block pairs."""
    block_counts = Lookup(
        df.groupBy("basket").agg(ceil(count("*") / block_items).alias("blocks"))
    )
    hashed_df = block_counts.attach(df, ["basket"], "inner").withColumn(
        "block", expr("pmod(xxhash64(id), blocks)")
    )
    blocks_df = _collect_item_ids(hashed_df, "basket", "blocks", "block")
    all_blocks_expr = "explode(sequence(0, blocks - 1))"
    left_df = blocks_df.selectExpr(
        "basket", "block AS tile_row", f"{all_blocks_expr} AS tile_column", "ids"
    )
    right_df = blocks_df.selectExpr(
        "basket",
        f"{all_blocks_expr} AS tile_row",
        "block AS tile_column",
        "ids AS others",
    )
    join_keys = ["basket", "tile_row", "tile_column"]
    return (
        repartition_by_keys(left_df, *join_keys)
        .join(right_df.hint("merge"), join_keys)
        .selectExpr("explode(ids) AS id", "others")
        .selectExpr("id", "explode(others) AS other", "1L AS baskets")
        .filter("id < other")
    )


def _filter_candidate_pairs(
    pairs_df: DataFrame, retained_df: DataFrame, skipped_df: DataFrame, min_baskets: int
) -> DataFrame:
    """Keep the pairs that would be frequent if they co-occurred in all their ``possible`` baskets.

    A basket is possible if both items skipped it, or if one skipped it and the other may have retained it,
    according to a 64-bit Bloom filter of that item's retained baskets.
    """
    bloom_mask = " | ".join(f"shiftleft(1L, hash(basket, {seed}))" for seed in range(3))
    skipped_by_item_df = skipped_df.groupBy("id").agg(
        collect_list("basket").alias("skipped")
    )
    item_lookup = Lookup(
        skipped_by_item_df.join(
            retained_df.groupBy("id").agg(expr(f"bit_or({bloom_mask}) AS marks")),
            "id",
            "left",
        )
    )
    predicates = []
    for side in ("id", "other"):
        side_lookup = item_lookup.select(
            f"id AS {side}", f"marks AS {side}_marks", f"skipped AS {side}_skipped"
        )
        pairs_df = side_lookup.attach(
            pairs_df,
            [side],
            salting=KeySalter(retained_df.selectExpr(f"id AS {side}"), [side]),
        )
        predicates.append(
            f"(array_contains({side}_skipped, basket) OR (({bloom_mask}) & ~{side}_marks) = 0)"
        )
    possible_expr = f"filter(array_union(id_skipped, other_skipped), basket -> {' AND '.join(predicates)})"
    candidates_df = pairs_df.selectExpr(
        "id", "other", "baskets", f"{possible_expr} AS possible"
    )
    return candidates_df.filter(
        f"baskets + coalesce(array_size(possible), 0) >= {min_baskets}"
    )


def _missed_meetings(candidates: DataFrame, oversized: DataFrame) -> DataFrame:
    """Return one row per candidate pair and basket that contains both items but was skipped by at least one."""
    basket_lookup = Lookup(oversized)
    matches_df = probes_df = candidates.selectExpr(
        "id", "other", "explode(possible) AS basket"
    )
    for side in ("id", "other"):
        join_keys = ["basket", side]
        matches_df = basket_lookup.select("basket", f"id AS {side}").attach(
            matches_df, join_keys, "semi", salting=KeySalter(probes_df, join_keys)
        )
    return matches_df.selectExpr("id", "other", "1L AS baskets")
