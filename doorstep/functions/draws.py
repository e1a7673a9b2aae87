"""Deterministic hash-based sampling and train/test splitting.

Results depend only on the order id, so they are stable across reruns, task retries and
repartitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42
BUCKETS = 100
TEST_BUCKETS = 20


def _leading_bits(digest: Column) -> Column:
    """Return the first 32 bits of a hex digest as an integer."""
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def split_bucket(order_id: Column) -> Column:
    """Return the order's hash bucket (0 to 99), used to assign test sets and folds."""
    return (_leading_bits(F.md5(order_id.cast("string"))) % BUCKETS).cast("int")


def is_test_order(order_id: Column) -> Column:
    """Return whether the order is in the 20% holdout set."""
    return split_bucket(order_id) < TEST_BUCKETS


def sampling_key(identifier: Column) -> Column:
    """Return a seeded hash that sorts identifiers in a reproducible pseudorandom order."""
    return F.md5(F.concat(identifier.cast("string"), F.lit(f":{SEED}")))


def key_to_fraction(key: Column) -> Column:
    """Map a sampling key to a uniform value in [0, 1) that is non-decreasing in the key."""
    return _leading_bits(key) / float(2**32)
