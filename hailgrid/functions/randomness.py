"""Random values hashed from a row's key, so they are stable across row order, partitioning and
task retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

from hailgrid.functions.columns import ColumnOrName

DEFAULT_SEED = 42


def random_bits(seed: int, *key_cols: ColumnOrName) -> Column:
    return xxhash64(lit(seed), *key_cols)


def random_uniform(seed: int, *key_cols: ColumnOrName) -> Column:
    """Return a uniform value in [0, 1), using the full 53-bit precision of a double."""
    return shiftrightunsigned(random_bits(seed, *key_cols), 11) / float(2**53)


def random_index(size: int, seed: int, *key_cols: ColumnOrName) -> Column:
    """Return a uniform integer from 1 to `size` inclusive, or null if `size` is 0."""
    if size == 0:
        return lit(None).cast("bigint")
    return pmod(random_bits(seed, *key_cols), lit(size)) + 1
