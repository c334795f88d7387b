"""Temperature mixing: flatten the token distribution over sources and sample documents to match.

A source's weight is its token share raised to an exponent, then normalised. An exponent of 1 keeps
the original proportions, and 0 weights all sources equally. Rows are processed only with built-in
Spark functions.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from hailgrid.llm.frames import MAX_BROADCAST_ROWS, temp_column_names
from hailgrid.operators.skew import join_skewed
from hailgrid.workspace import materialize, materialize_with_count

# Each document gets a pseudorandom sampling key (`lot`), whose leading bits are its block id.
_LOT_BITS, _BLOCK_BITS = 60, 10
N_BLOCKS = 2**_BLOCK_BITS
_BISECTION_STEPS = 50

# Maps a source size in tokens to the number of sources of that size.
SizeHistogram = dict[int, int]


@dataclass(frozen=True)
class MixTarget:
    """Targets for the mixture. `max_epochs` takes precedence over `entropy` if they conflict."""

    # Minimum entropy of the weights, as a fraction of the entropy of uniform weights.
    entropy: float = 0.95
    # Maximum number of passes over any source.
    max_epochs: float = 4.0
    # Token budget, as a multiple of the input token count.
    budget: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.entropy <= 1:
            raise ValueError("entropy must be between 0 and 1")
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError("budget must be positive and at most max_epochs")


def word_count(text: str = "text") -> Column:
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("long")


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    *,
    text: str = "text",
    source: str = "source",
    doc_id: str = "doc_id",
    tokens: Column | None = None,
    broadcast_sources: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Resample `docs` to the target mixture, returning each row once per time it is sampled.

    Each source is hashed into 1,024 blocks. Every epoch reads the blocks in a new permutation, and
    sampling stops before the document that would exceed the source's token quota. A source thus
    falls short of its quota by less than one document, and its documents' sample counts differ by
    at most one. Adds the columns `source_weight`, `epoch` (zero-based), `block` and `mix_position`
    (0 to 1). Sort by `mix_position` to interleave the sources evenly. No text is shuffled.

    `tokens` defaults to the word count; null and negative counts are treated as 0. Rows with no
    tokens are sampled with their block, but sources with no tokens are dropped. Null is treated as
    a separate source. Rows with the same id, text and source count as one document: all or none
    are sampled. Texts may be of any length, other columns pass through, and empty input gives
    empty output.
    """
    key_col, sample_key_col, plan_col = temp_column_names(docs, "source", "lot", "plan")
    doc_hash = xxhash64(lit(target.seed), doc_id, text)
    keyed_docs = docs.withColumns(
        {
            key_col: xxhash64(source),
            sample_key_col: shiftrightunsigned(doc_hash, 64 - _LOT_BITS),
        }
    )
    n_tokens = greatest(
        (word_count(text) if tokens is None else tokens).cast("long"), lit(0)
    )
    doc_sizes = materialize(
        keyed_docs.select(key_col, sample_key_col, n_tokens).toDF(
            "source", "lot", "tokens"
        )
    )
    quotas, n_sources = materialize_with_count(compute_source_quotas(doc_sizes, target))

    def join_on_source(
        df: DataFrame, lookup_df: DataFrame, join_key: str, count_col: str
    ) -> DataFrame:
        if n_sources <= broadcast_sources:
            return df.join(broadcast(lookup_df), join_key)
        return join_skewed(df, lookup_df, [join_key], count_col)

    cutoffs = _find_epoch_cutoffs(doc_sizes, quotas, target.seed, join_on_source)
    plans = cutoffs.select(col("source").alias(key_col), struct("*").alias(plan_col))
    whole_epochs = col(plan_col)["whole_epochs"]
    cutoff = col(plan_col)["stop"]
    n_copies = whole_epochs + (
        _place(col(sample_key_col), col(key_col), whole_epochs, target.seed) < cutoff
    ).cast("int")
    position = _place(col(sample_key_col), col(key_col), col("epoch"), target.seed)
    return (
        join_on_source(keyed_docs, plans, key_col, f"{plan_col}.n_rows")
        .filter(n_copies > 0)
        .withColumn("epoch", explode(sequence(lit(0), n_copies - 1)))
        .withColumns(
            {
                "source_weight": col(plan_col)["weight"],
                "block": shiftright(sample_key_col, _LOT_BITS - _BLOCK_BITS).cast(
                    "int"
                ),
                "mix_position": (col("epoch") + position / 2**_LOT_BITS)
                / (whole_epochs + cutoff / 2**_LOT_BITS),
            }
        )
        .drop(key_col, sample_key_col, plan_col)
    )


def compute_source_quotas(doc_sizes: DataFrame, target: MixTarget) -> DataFrame:
    """Return each source's quota as `(source, n_rows, weight, whole_epochs, left)`.

    `left` is the token budget of the partial epoch. Only the distinct source sizes are collected to
    the driver; for T tokens there are at most sqrt(2 T) of them.
    """
    source_totals = materialize(
        doc_sizes.groupBy("source")
        .agg(F.sum("tokens").alias("size"), count("*").alias("n_rows"))
        .filter("size > 0")
    )
    sizes = dict(source_totals.groupBy("size").count().collect())
    exponent = find_mixing_exponent(sizes, target)
    weight = F.pow("size", lit(exponent)) / (_power_sum(sizes, exponent) or 1.0)
    quota = least(
        F.round(weight * (target.budget * _power_sum(sizes, 1))).cast("long"),
        floor(col("size") * target.max_epochs),
    )
    return source_totals.select(
        "source",
        "n_rows",
        weight.alias("weight"),
        floor(quota / col("size")).cast("int").alias("whole_epochs"),
        (quota % col("size")).alias("left"),
    )


def find_mixing_exponent(sizes: SizeHistogram, target: MixTarget) -> float:
    """Return the largest exponent meeting the entropy target, raised if `max_epochs` requires."""
    if len(sizes) < 2:
        return 1.0
    target_entropy = target.entropy * math.log(sum(sizes.values()))
    token_budget = target.budget * _power_sum(sizes, 1)
    min_size = min(sizes)

    def compute_entropy(exponent: float) -> float:
        total = _power_sum(sizes, exponent)
        weights = ((size**exponent / total, n) for size, n in sizes.items())
        return -math.fsum(n * weight * math.log(weight) for weight, n in weights)

    def compute_max_epochs(exponent: float) -> float:
        return token_budget * min_size ** (exponent - 1) / _power_sum(sizes, exponent)

    return max(
        _bisect(lambda exponent: compute_entropy(exponent) <= target_entropy),
        _bisect(lambda exponent: compute_max_epochs(exponent) <= target.max_epochs),
    )


def _power_sum(sizes: SizeHistogram, exponent: float) -> float:
    return math.fsum(n * size**exponent for size, n in sizes.items())


def _bisect(predicate: Callable[[float], bool]) -> float:
    """Return the point in [0, 1] where a monotonic predicate becomes true, or 1 if it never does."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        low, high = (low, mid) if predicate(mid) else (mid, high)
    return high


def _place(sample_key: Column, source: Column, epoch: Column, seed: int) -> Column:
    """Return a document's position in an epoch.

    The position is the sampling key with an affine permutation applied to its block id.
    """
    offset_bits = _LOT_BITS - _BLOCK_BITS
    epoch_hash = xxhash64(lit(seed), source, epoch)
    stride = pmod(epoch_hash, lit(N_BLOCKS)).bitwiseOR(1)
    permuted_block = (
        shiftright(sample_key, offset_bits) * stride
        + shiftrightunsigned(epoch_hash, 32)
    ) % N_BLOCKS
    return shiftleft(permuted_block, offset_bits) + sample_key % 2**offset_bits


def _find_epoch_cutoffs(
    doc_sizes: DataFrame, quotas: DataFrame, seed: int, join_fn: Callable
) -> DataFrame:
    """Return the quotas with `stop`, the first position in the partial epoch that is over budget.

    Finds the block where the budget runs out, then the sub-block within it, and so on down to one
    document. Each running sum therefore covers at most 1,024 rows, regardless of source size.
    """
    cutoffs = quotas.selectExpr("*", "`left` > 0 AS partial", "0L AS stop")
    plan_cols = cutoffs.drop("stop").columns
    position = _place(col("lot"), col("source"), col("whole_epochs"), seed)
    for bits in range(_LOT_BITS, 0, -_BLOCK_BITS):
        blocks = (
            join_fn(doc_sizes, cutoffs, "source", "n_rows")
            .filter(shiftright(position, bits) == shiftright("stop", bits))
            .groupBy(
                *plan_cols, shiftright(position, bits - _BLOCK_BITS).alias("block")
            )
            .agg(
                F.sum("tokens").alias("n"),
                F.min(position).alias("stop"),
                F.max(position).alias("last"),
            )
        )
        tokens_before = F.sum("n").over(
            Window.partitionBy("source").orderBy("block")
        ) - col("n")
        cutoff_blocks, n_unresolved = materialize_with_count(
            blocks.withColumn("left", col("left") - tokens_before).filter(
                "`left` BETWEEN 0 AND n - 1"
            ),
            col("stop") != col("last"),
        )
        cutoffs = cutoff_blocks.select(*plan_cols, "stop")
        if not n_unresolved:
            break
    return cutoffs.withColumn("stop", expr("IF(partial, stop, 0)"))
