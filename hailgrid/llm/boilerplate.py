"""Remove boilerplate lines that appear on many sites, such as licence and cookie notices."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    arrow_udf,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode_outer,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from hailgrid.functions.columns import let
from hailgrid.llm.arrays import lengths_to_offsets, lengths_to_segment_ids
from hailgrid.llm.frames import as_nondeterministic, temp_column_names
from hailgrid.operators.skew import join_skewed
from hailgrid.workspace import materialize, materialize_with_count

# Broadcast up to this many line hashes (16 MB) to avoid shuffling the text.
MAX_BROADCAST_LINES = 2_000_000
_TRIM_CHARS = " \t\r"


@dataclass(frozen=True)
class BoilerplateRule:
    """A line is boilerplate if it appears on at least `min_sites` distinct sites."""

    min_sites: int = 10
    # Each HyperLogLog sketch has 2 ** precision registers.
    precision: int = 12
    # Estimates within this many standard errors of `min_sites` are verified with an exact count.
    standard_errors: float = 6.0

    @property
    def margin(self) -> int:
        relative_error = 1.04 / math.sqrt(2**self.precision)
        return math.ceil(self.standard_errors * relative_error * self.min_sites)


def remove_boilerplate(
    docs: DataFrame,
    rule: BoilerplateRule = BoilerplateRule(),
    *,
    text: str = "text",
    site: str = "source",
    doc_id: str = "doc_id",
    broadcast_lines: int = MAX_BROADCAST_LINES,
) -> DataFrame:
    """Remove boilerplate lines from each row's text and count them in `n_lines_removed`.

    Lines are split on line feeds, trimmed and compared by 64-bit hash. Every occurrence is removed,
    so a text containing only boilerplate becomes empty. Blank lines, null texts and lines repeated
    within only one site are unchanged. Rows with a null site count as a single site. Ids may be
    null or duplicated, and duplicate rows are preserved. Texts may be of any length, other columns
    pass through, and empty input produces empty output.
    """
    lines = materialize(extract_line_occurrences(docs, text, site, doc_id))
    boilerplate, n_boilerplate = materialize_with_count(
        find_boilerplate_lines(lines, rule)
    )
    key_col, positions_col = temp_column_names(docs, "key", "cuts")
    if n_boilerplate <= broadcast_lines:
        flagged = docs.withColumn(
            positions_col,
            _find_boilerplate_positions(boilerplate, _line_hashes(col(text))),
        )
    else:
        matches = join_skewed(
            lines, boilerplate, ["line"], "n_occurrences", "left_semi"
        )
        by_doc = matches.groupBy(col("key").alias(key_col)).agg(
            collect_set("position").alias(positions_col)
        )
        flagged = docs.withColumn(key_col, _row_key(doc_id, text)).join(
            by_doc, key_col, "left"
        )
    n_removed = coalesce(array_size(positions_col), lit(0))
    cleaned = when(
        n_removed > 0, _remove_lines(col(text), col(positions_col))
    ).otherwise(col(text))
    return flagged.withColumns({text: cleaned, "n_lines_removed": n_removed}).drop(
        key_col, positions_col
    )


def extract_line_occurrences(
    docs: DataFrame, text: str, site: str, doc_id: str
) -> DataFrame:
    """Return `(key, site, position, line)` per non-blank line. All but `position` are hashed."""
    keyed = docs.select(
        _row_key(doc_id, text).alias("key"),
        xxhash64(site).alias("site"),
        col(text).alias("text"),
    )
    lines = posexplode_outer(_line_hashes(col("text"))).alias("position", "line")
    return keyed.select("key", "site", lines).filter("line IS NOT NULL")


def find_boilerplate_lines(lines: DataFrame, rule: BoilerplateRule) -> DataFrame:
    """Return `(line, n_occurrences, n_sites, exact)` for the boilerplate in materialized `lines`.

    Each task shuffles one HyperLogLog sketch of sites per line, regardless of the line's frequency.
    Only lines whose merged estimate is close to the threshold get an exact distinct count.
    """
    sketch = hll_sketch_agg("site", rule.precision)
    candidates = materialize(
        lines.groupBy("line")
        .agg(
            count("*").alias("n_occurrences"),
            hll_sketch_estimate(sketch).alias("n_sites"),
        )
        .filter(col("n_sites") >= rule.min_sites - rule.margin)
        .filter(col("n_occurrences") >= rule.min_sites)
    )
    is_borderline = col("n_sites") <= rule.min_sites + rule.margin
    recounted = (
        join_skewed(
            lines.select("line", "site"),
            candidates.filter(is_borderline),
            ["line"],
            "n_occurrences",
        )
        .groupBy("line", "n_occurrences")
        .agg(count_distinct("site").alias("n_sites"))
        .filter(col("n_sites") >= rule.min_sites)
    )
    estimated = candidates.filter(~is_borderline).withColumn("exact", lit(False))
    return estimated.unionByName(recounted.withColumn("exact", lit(True)))


def _row_key(doc_id: str, text: str) -> Column:
    """Build a join key: the text disambiguates duplicate ids, and the id avoids skew on copies."""
    return struct(xxhash64(doc_id).alias("id"), xxhash64(text).alias("text"))


def _line_hashes(text: Column) -> Column:
    """Return an array with the hash of each trimmed line, or null for blank lines."""

    def hash_line(line: Column) -> Column:
        trimmed = btrim(line, lit(_TRIM_CHARS))
        return when(trimmed != "", xxhash64(trimmed))

    return transform(split(text, "\n"), hash_line)


def _find_boilerplate_positions(boilerplate: DataFrame, hashes: Column) -> Column:
    # Append a sentinel so that the binary search always returns a valid index.
    sorted_hashes = np.sort(boilerplate.select("line").toArrow()["line"].to_numpy())
    lookup_bc = boilerplate.sparkSession.sparkContext.broadcast(
        np.append(sorted_hashes, 2**63 - 1)
    )

    @arrow_udf("array<int>")
    def find_positions(batch: pa.Array) -> pa.Array:
        lookup, lines = lookup_bc.value, batch.flatten()
        values = lines.fill_null(0).to_numpy()
        indices = np.searchsorted(lookup, values)
        matches = np.flatnonzero(
            (lookup[indices] == values) & np.asarray(lines.is_valid())
        )
        n_lines = batch.value_lengths().fill_null(0).to_numpy()
        offsets = lengths_to_offsets(n_lines)
        positions = matches - offsets[lengths_to_segment_ids(n_lines)[matches]]
        return pa.ListArray.from_arrays(
            np.searchsorted(matches, offsets), positions.astype(np.int32)
        )

    return as_nondeterministic(find_positions)(hashes)


def _remove_lines(text: Column, positions: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining = array_except(sequence(lit(0), size(lines) - 1), positions)
        return array_join(transform(remaining, lambda position: lines[position]), "\n")

    return let(split(text, "\n"), join_remaining)
