"""Join strategies for a large, possibly skewed fact table and a lookup table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.workspace import checkpoint_dataframe

BROADCAST_LIMIT_CONF_KEY = "spark.farelake.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
MAX_HOT_KEYS = 1_000
_HASH_ENTRY_BYTES = 48


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` fits the broadcast limit. Triggers a job, so checkpoint an expensive DataFrame first."""
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_CONF_KEY, str(DEFAULT_BROADCAST_LIMIT))
    )
    row_bytes = f"octet_length(CAST(struct(*) AS string)) + {_HASH_ENTRY_BYTES + 8 * len(df.columns)}"
    [[estimated_bytes]] = df.selectExpr(f"coalesce(sum({row_bytes}), 0)").collect()
    return estimated_bytes < limit


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` fits the broadcast limit; otherwise return it unchanged."""
    return F.broadcast(df) if fits_broadcast(df) else df


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the key columns of ``left``. Supports inner and left join types."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    small: bool | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``lookup`` that has one row per key, using null-safe equality.

    A lookup that fits the broadcast limit is broadcast to avoid shuffling the facts; a larger one is joined with
    :func:`join_skewed`. Pass ``small`` to reuse an earlier :func:`fits_broadcast` result.
    """
    if fits_broadcast(lookup) if small is None else small:
        return join_null_safe(facts, F.broadcast(lookup), keys, how)
    return join_skewed(facts, lookup, keys, how)


def prefilter_by_broadcast(facts: DataFrame, filter_keys: DataFrame) -> DataFrame:
    """Filter ``facts`` ahead of a shuffle with a broadcast semi join on ``filter_keys``.

    This is a no-op if the keys are too large to broadcast, so use it only for rows that are also filtered downstream.
    """
    filter_keys = checkpoint_dataframe(filter_keys)
    return (
        join_null_safe(
            facts, F.broadcast(filter_keys), filter_keys.columns, "left_semi"
        )
        if fits_broadcast(filter_keys)
        else facts
    )


def join_skewed(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Join skewed ``facts`` using a broadcast join for the hot keys and a shuffle join for the rest.

    Only the lookup rows for the ``hot_keys`` most frequent keys are broadcast. Each remaining key accounts for less
    than ``1 / hot_keys`` of the fact rows.
    """
    key_counts = facts.groupBy(*keys).agg(F.count("*").alias("_rows"))
    hot_keys_df = F.broadcast(
        checkpoint_dataframe(
            key_counts.orderBy(F.desc("_rows")).limit(hot_keys).select(*keys)
        )
    )
    hot_lookup = F.broadcast(join_null_safe(lookup, hot_keys_df, keys, "left_semi"))
    broadcast_joined = join_null_safe(
        join_null_safe(facts, hot_keys_df, keys, "left_semi"), hot_lookup, keys, how
    )
    shuffle_joined = join_null_safe(
        join_null_safe(facts, hot_keys_df, keys, "left_anti"), lookup, keys, how
    )
    return broadcast_joined.unionByName(shuffle_joined)
