"""Pre-filter a large table by join key to reduce the amount of data shuffled."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.sources.sizes import is_broadcastable

# Maximum Bloom filter size in 64-bit words, regardless of the key count. At five keys per word,
# the false positive rate is about 1%.
FILTER_WORDS = 2**19
_BITS_PER_KEY = 4


def _word_and_bits(keys: Sequence[Column]) -> tuple[Column, Column]:
    key_hash = F.xxhash64(*keys)
    bit_positions = (
        F.shiftright(key_hash, 32 + 6 * k).bitwiseAND(63) for k in range(_BITS_PER_KEY)
    )
    masks = (
        F.call_function("shiftleft", F.expr("1L"), pos.cast("int"))
        for pos in bit_positions
    )
    return F.pmod(key_hash, F.lit(FILTER_WORDS)), reduce(
        lambda a, b: a.bitwiseOR(b), masks
    )


def split_by_bloom_filter(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches with ``other_df`` on ``keys``.

    The keys are broadcast as a blocked Bloom filter, so ``df`` is not shuffled. Null is treated
    as a regular key value. Each returned DataFrame scans ``df`` independently.
    """
    word_index, mask = _word_and_bits(
        [F.col(key).try_cast(df.schema[key].dataType) for key in keys]
    )
    bloom_df = F.broadcast(
        other_df.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    word_index, mask = _word_and_bits([F.col(key) for key in keys])
    might_match = (F.col("_word") == word_index) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(bloom_df, might_match, "left_semi"), df.join(
        bloom_df, might_match, "left_anti"
    )


def prefilter_for_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Bloom-filter ``df`` by the join keys of ``other_df``, unless Spark will broadcast them."""
    return (
        df
        if is_broadcastable(other_df.select(*keys))
        else split_by_bloom_filter(df, other_df, keys)[0]
    )


def null_safe_anti_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows of ``df`` whose ``keys`` are not in ``other_df``, using null-safe equality."""
    keys_df = other_df.select(*(F.col(key).alias(f"_{key}") for key in keys))
    join_condition = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys]
    if is_broadcastable(keys_df):
        return df.join(keys_df, join_condition, "left_anti")
    candidates_df, unmatched_df = split_by_bloom_filter(df, other_df, keys)
    return unmatched_df.unionByName(
        candidates_df.join(keys_df, join_condition, "left_anti")
    )
