"""Joins between a large, skewed table and a lookup table whose size is not known in advance.

The lookup is materialized and measured first. A small lookup is broadcast, so the large table is never shuffled.
A large lookup uses a sort-merge join, with hot keys salted across many tasks.
"""

import copy
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tillroll.operators.skew import SALT_COLUMN, KeySalter
from tillroll.workspace import materialize, materialize_with_metrics, release

# Spark applies its broadcast threshold to compressed files, whereas lookups are measured uncompressed.
_COMPRESSION_RATIO = 4

_BYTES_PER_FIELD = 16

_FILTER_WORDS = 1 << 21


class Lookup:
    """A table with few rows per key, materialized once for reuse in joins with fact tables.

    ``metrics`` are additional whole-table aggregates computed during materialization and exposed in ``measured``.
    """

    def __init__(self, df: DataFrame, **metrics: Column):
        self.frame, self.measured = materialize_with_metrics(
            df,
            rows=F.count("*"),
            variable_bytes=_sum_variable_width_bytes(df.schema),
            **metrics,
        )
        self.rows: int = self.measured["rows"]

    @property
    def is_small(self) -> bool:
        """Whether the measured size allows a broadcast under ``spark.sql.autoBroadcastJoinThreshold``."""
        size_bytes = (
            self.rows * len(self.frame.columns) * _BYTES_PER_FIELD
            + self.measured["variable_bytes"]
        )
        return size_bytes <= self._broadcast_bytes

    @property
    def _broadcast_bytes(self) -> int:
        return max(
            0,
            _COMPRESSION_RATIO
            * self.frame.sparkSession._jconf.autoBroadcastJoinThreshold(),
        )

    def select(self, *expressions: str) -> "Lookup":
        """Project the materialized rows with SQL expressions that select, rename or derive numeric columns."""
        projected = copy.copy(self)
        projected.frame = self.frame.selectExpr(*expressions)
        return projected

    def attach(
        self,
        facts: DataFrame,
        keys: Sequence[str],
        how: str = "left",
        *,
        condition: Column | None = None,
        nulls_match: bool = False,
        salting: KeySalter | None = None,
    ) -> DataFrame:
        """Equi-join ``facts`` to the lookup on ``keys``, with an optional additional ``condition``.

        ``how`` is inner, left, semi or anti. Detecting hot keys takes an extra scan of the facts; to avoid it,
        pass a ``salting`` built from a materialized table with the same keys. Facts it has already salted keep
        their salt.
        """
        lookup, is_small = self.frame, self.is_small
        if not is_small:
            salting = salting or KeySalter(facts, keys)
            facts = facts if SALT_COLUMN in facts.columns else salting.split(facts)
            lookup, keys = salting.replicate(lookup), [*keys, SALT_COLUMN]
        key_aliases = {key: f"_lookup_{key}" for key in keys}
        lookup = lookup.withColumnsRenamed(key_aliases)
        equality_op = "<=>" if nulls_match else "="
        keys_match = expr(
            " AND ".join(
                f"`{key}` {equality_op} `{alias}`" for key, alias in key_aliases.items()
            )
        )
        joined = facts.join(
            broadcast(lookup) if is_small else lookup.hint("merge"),
            keys_match if condition is None else keys_match & condition,
            how,
        )
        return joined.drop(SALT_COLUMN, *key_aliases.values())

    def attach_by_use(
        self,
        facts: DataFrame,
        keys: Sequence[str],
        frequency_df: DataFrame,
        weight: str | None = None,
        after: Sequence[tuple["Lookup", Sequence[str], DataFrame]] = (),
    ) -> DataFrame:
        """Inner-join ``facts`` to the lookup, shuffling only the facts with infrequent keys.

        If the whole lookup is too large to broadcast, its most frequently used rows are broadcast, up to the size
        limit. Key frequencies are counted in ``frequency_df``, a table with the facts' keys, or summed from its
        ``weight`` column. They affect only the join strategy for each fact, never the result.

        ``after`` lists lookups to join first, each with its own ``keys`` and ``frequency_df``. The facts are split
        before any join, so each large lookup adds one scan of them, whereas a separate call would double the scans.
        """

        def join_prior_lookups(df: DataFrame) -> DataFrame:
            if not after:
                return df
            lookup, prior_keys, prior_frequency_df = after[-1]
            return lookup.attach_by_use(
                df, prior_keys, prior_frequency_df, weight, after[:-1]
            )

        frequent = (
            None if self.is_small else self._most_used(frequency_df, keys, weight)
        )
        if frequent is None:
            return self.attach(
                join_prior_lookups(facts),
                keys,
                "inner",
                salting=KeySalter(frequency_df, keys, weight),
            )
        frequent_facts = (
            join_prior_lookups(frequent.attach(facts, keys, "semi")) if after else facts
        )
        rare_facts = frequent.attach(facts, keys, "anti")
        for lookup, prior_keys, prior_frequency_df in after:
            # These facts rarely share ``keys``, so salting by them spreads the other lookups' hot keys with no extra scan.
            salting = KeySalter(prior_frequency_df, prior_keys, weight)
            join_input = (
                rare_facts if lookup.is_small else salting.split_by(rare_facts, keys)
            )
            rare_facts = lookup.attach(join_input, prior_keys, "inner", salting=salting)
        rare_facts = self.attach(
            rare_facts,
            keys,
            "inner",
            salting=KeySalter(
                frequent.attach(frequency_df, keys, "anti"), keys, weight
            ),
        )
        return frequent.attach(frequent_facts, keys, "inner").union(rare_facts)

    def _most_used(
        self, facts: DataFrame, keys: Sequence[str], weight: str | None
    ) -> "Lookup | None":
        """Return the most used rows that fit in a broadcast, if any. Collects one row per distinct frequency."""
        if not self._broadcast_bytes:
            return None
        key_hash = xxhash64(*keys).alias("_key_hash")
        key_counts = facts.groupBy(key_hash).agg(
            (F.sum(weight) if weight else F.count("*")).alias("_uses")
        )
        with_counts = materialize(
            self.frame.select("*", key_hash)
            .join(key_counts, "_key_hash")
            .drop("_key_hash")
        )
        size_bytes = F.count("*") * len(
            self.frame.columns
        ) * _BYTES_PER_FIELD + _sum_variable_width_bytes(self.frame.schema)
        histogram = sorted(
            with_counts.groupBy("_uses").agg(size_bytes).collect(), reverse=True
        )
        cumulative_bytes = accumulate(bin_bytes for _, bin_bytes in histogram)
        eligible_counts = [
            count
            for (count, _), total in zip(histogram, cumulative_bytes)
            if total <= self._broadcast_bytes
        ]
        frequent = (
            Lookup(
                with_counts.filter(col("_uses") >= eligible_counts[-1]).drop("_uses")
            )
            if eligible_counts
            else None
        )
        release(with_counts)
        return frequent

    def sieve(
        self, facts: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``facts`` into possible matches and definite non-matches without shuffling them.

        The lookup's keys are broadcast as a Bloom filter of at most ``_FILTER_WORDS`` 64-bit words. The false
        positive rate rises as the lookup grows beyond about ten million keys, but there are no false negatives.
        """
        cast_keys = [
            col(name).try_cast(dtype) for name, dtype in self.frame.select(*keys).dtypes
        ]
        key_hash = xxhash64(*cast_keys)
        one = lit(1).cast("long")
        word_index = pmod(key_hash, lit(_FILTER_WORDS))
        first_bit, second_bit = (
            call_function("shiftleft", one, shiftright(key_hash, offset).cast("int"))
            for offset in (40, 50)
        )
        mask = first_bit.bitwiseOR(second_bit)
        bloom_filter = broadcast(
            self.frame.groupBy(word_index.alias("_word")).agg(
                bit_or(mask).alias("_bits")
            )
        )
        might_match = (word_index == bloom_filter["_word"]) & (
            bloom_filter["_bits"].bitwiseAND(mask) == mask
        )
        return facts.join(bloom_filter, might_match, "semi"), facts.join(
            bloom_filter, might_match, "anti"
        )

    def narrow(self, facts: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Filter out most unmatched facts before an inner join that would shuffle them."""
        return facts if self.is_small else self.sieve(facts, keys)[0]

    def remove_from(
        self, facts: DataFrame, keys: Sequence[str], condition: Column | None = None
    ) -> DataFrame:
        """Anti-join ``facts`` to the lookup. Definite non-matches bypass the join, so few rows are shuffled."""
        if self.is_small:
            return self.attach(facts, keys, "anti", condition=condition)
        candidates, unmatched = self.sieve(facts, keys)
        return unmatched.union(
            self.attach(candidates, keys, "anti", condition=condition)
        )


def _sum_variable_width_bytes(schema: StructType) -> Column:
    size_exprs = ["0L"]
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size_exprs.append(f"coalesce(4 * octet_length(to_json(`{field.name}`)), 0)")
    return expr(f"coalesce(sum({' + '.join(size_exprs)}), 0)")
