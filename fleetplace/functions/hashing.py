"""Deterministic, hash-based random values.

Each value is a hash of a seed, a salt and the row's keys. Unlike ``rand`` and ``randomSplit``, results are guaranteed
to be stable across repartitioning, task retries and reruns. Different salts produce independent values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
_MANTISSA_BITS = 53


def random_key(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return an integer uniformly distributed over the full 64-bit range."""
    return F.xxhash64(F.lit(seed).cast("long"), F.lit(salt), *keys)


def random_fraction(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a double uniformly distributed in [0, 1)."""
    return (
        F.shiftrightunsigned(random_key(seed, salt, *keys), 64 - _MANTISSA_BITS)
        / 2.0**_MANTISSA_BITS
    )


def random_choice(options: Column, seed: int, salt: str, *keys: Column | str) -> Column:
    """Select one element of the ``options`` array uniformly at random."""
    return F.get(
        options, (random_fraction(seed, salt, *keys) * F.size(options)).cast("int")
    )


def random_subset(
    options: Column, size: Column | int, seed: int, salt: str, *keys: Column | str
) -> Column:
    """Sample ``size`` elements from the ``options`` array without replacement, or all of them if it has fewer."""
    keyed_options = F.transform(
        options,
        lambda option: F.struct(
            random_key(seed, salt, *keys, option).alias("draw"), option.alias("option")
        ),
    )
    return F.slice(F.sort_array(keyed_options), 1, size)["option"]
