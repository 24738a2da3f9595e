"""Track the loads applied to a table so that each is applied exactly once.

The table's metadata (``notes``) stores a digest of every applied load. An unchanged resubmitted load is skipped.
A load resubmitted with different rows, or out of order for a job that requires ordering, raises an error naming it.
"""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count

from tillroll.errors import DataQualityError
from tillroll.functions.keys import row_hash
from tillroll.operators.calendar import date_partition_filter

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PendingLoads:
    """The ``rows`` and ``dates`` of pending loads, and the full ``applied`` digest map to store after applying them."""

    rows: DataFrame
    dates: list[date]
    applied: dict[str, str]


def find_pending_loads(
    loads: DataFrame, applied: Mapping[str, str], in_order: bool = True
) -> PendingLoads:
    """Find the dated loads not in ``applied``. With ``in_order``, fail if any is older than an applied load."""
    new_digests = find_new_digests(
        compute_load_digests(loads, col("load_date"), "load_date"), applied
    )
    if in_order:
        reject_out_of_order_loads(new_digests, applied)
    return PendingLoads(
        filter_loads_by_date(loads, new_digests),
        sorted(map(date.fromisoformat, new_digests)),
        {**applied, **new_digests},
    )


def filter_loads_by_date(loads: DataFrame, load_dates: Iterable[str]) -> DataFrame:
    """Return the rows whose ``load_date`` is one of the given ISO dates."""
    return loads.filter(
        date_partition_filter("load_date", map(date.fromisoformat, load_dates))
    )


def compute_load_digests(
    df: DataFrame, load_key: Column, key_name: str
) -> dict[str, str]:
    """Map each ``load_key`` value, as a string, to an order-independent digest: row count and sum of row hashes."""
    content_hash = row_hash(df.select(*sorted(df.columns)))
    digest = concat_ws(":", count("*"), F.sum(content_hash.cast("decimal(20,0)")))
    digests_df = df.groupBy(load_key.alias("load")).agg(digest.alias("digest"))
    digests = dict(digests_df.selectExpr("string(load)", "digest").collect())
    if None in digests:
        raise DataQualityError(f"Some rows have no {key_name}")
    return digests


def find_new_digests(
    incoming: Mapping[str, str], applied: Mapping[str, str]
) -> dict[str, str]:
    """Return the digests of incoming loads not yet applied. Fail if an applied load's digest has changed."""
    resubmitted = sorted(incoming.keys() & applied.keys())
    if changed := [key for key in resubmitted if incoming[key] != applied[key]]:
        raise DataQualityError(f"Already applied with other rows: {', '.join(changed)}")
    if resubmitted:
        logger.info(
            "Skipping %d already applied, from %s to %s",
            len(resubmitted),
            resubmitted[0],
            resubmitted[-1],
        )
    return {key: digest for key, digest in incoming.items() if key not in applied}


def reject_out_of_order_loads(
    new_dates: Iterable[str], applied_dates: Iterable[str]
) -> None:
    """Fail if any new load is older than the latest applied load."""
    latest_applied = max(applied_dates, default="")
    if late_dates := sorted(day for day in new_dates if day < latest_applied):
        raise DataQualityError(
            f"Never applied, and older than the applied load of {latest_applied}: {', '.join(late_dates)}"
        )
