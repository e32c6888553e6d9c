"""Join helpers with explicit size checks.

A side is broadcast only after counting it against a row bound (the count stops reading
once the bound is passed). Beyond the bound the join is left to Spark: a sort-merge join
on the key, which AQE may still turn into a broadcast join once it has measured the
shuffled sizes, and whose skewed partitions AQE splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table broadcast without question: well under executor memory even with
# wide string keys (about 100 bytes a row gives 200 MB).
DEFAULT_BROADCAST_ROWS = 2_000_000


def row_count_at_most(df: DataFrame, bound: int) -> bool:
    """True when ``df`` has at most ``bound`` rows; reads at most ``bound + 1`` rows."""
    return df.limit(bound + 1).count() <= bound


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when its row count is proven to be at most ``max_rows``."""
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df


def lookup_join(facts: DataFrame, dimension: DataFrame, key: str | list[str], how: str = "left",
                max_broadcast_rows: int | None = None) -> DataFrame:
    """Join facts to a lookup table that has one row per key.

    With ``max_broadcast_rows`` the lookup is counted first and broadcast when within the
    bound; use it for fixed lookup tables that are cheap to count. Without it, the lookup
    is derived from the data and is not counted up front: AQE measures it after its
    shuffle and broadcasts it then if it is small, else keeps the sort-merge join and
    splits skewed partitions.
    """
    if max_broadcast_rows is not None:
        dimension = broadcast_if_small(dimension, max_broadcast_rows)
    return facts.join(dimension, key, how)


# A key with more fact rows than this is split across several tasks in a skew-split join.
DEFAULT_ROWS_PER_KEY = 1_000_000
# From this many rows per key on, the hot-key set is broadcast without counting it: an
# input of up to 2e11 facts (2e12 at the default above) has at most DEFAULT_BROADCAST_ROWS
# hot keys.
PROVEN_ROWS_PER_KEY = 100_000


def skew_split_join(facts: DataFrame, lookup: DataFrame, key: str, counts: DataFrame, how: str = "left",
                    rows_per_key: int = DEFAULT_ROWS_PER_KEY, salt_columns: tuple[str, ...] = ("line",),
                    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join facts to a one-row-per-key lookup when a few keys hold a large share of facts.

    ``counts`` gives the number of fact rows per key (``key, n``). Keys with more than
    ``rows_per_key`` rows are hot: each of their facts gets a salt from a hash of
    ``salt_columns`` (stable across task retries) and their lookup row is repeated once per
    salt value, so a hot key's facts are spread over ``ceil(n / rows_per_key)`` tasks
    instead of one. Other keys join with salt 0 as usual.

    The hot set is broadcast. Its size is bounded by ``total facts / rows_per_key``: with
    the default of one million rows per key, a log of 5e11 lines (about 100 TB) has at
    most 500,000 hot keys, a few megabytes. That bound needs no counting job; below
    ``PROVEN_ROWS_PER_KEY`` the bound is weak and the set is counted first.
    """
    hot = counts.where(F.col("n") > rows_per_key).select(
        key, F.ceil(F.col("n") / F.lit(rows_per_key)).cast("int").alias("_salts")
    )
    hot = F.broadcast(hot) if rows_per_key >= PROVEN_ROWS_PER_KEY else broadcast_if_small(hot, max_broadcast_rows)
    salted_facts = facts.join(hot, key, "left").withColumn(
        "_salt",
        F.when(F.col("_salts").isNull(), F.lit(0)).otherwise(
            F.pmod(F.xxhash64(*salt_columns), F.col("_salts").cast("bigint")).cast("int")),
    ).drop("_salts")
    salted_lookup = lookup.join(hot, key, "left").select(
        *lookup.columns,
        F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1)).alias("_salt"),
    )
    return salted_facts.join(salted_lookup, [key, "_salt"], how).drop("_salt")
