"""A blocked Bloom filter of fingerprints, stored as a table so that it scales with the history.

Each row holds one block of eight 64-bit words (Putze, Sanders and Singler, "Cache-, Hash- and
Space-Efficient Bloom Filters", 2007). A fingerprint hashes to one block and sets one bit per word.
The filter is built by an aggregation and probed by a join, so it never has to fit on one machine.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from holdlog.schemas import BIGINT, build_schema

_WORD_COLUMNS = [f"word_{index}" for index in range(8)]

# 16 bits per fingerprint, for a false positive rate of about 0.1%.
_FINGERPRINTS_PER_BLOCK = 32

SCHEMA = build_schema(
    block=BIGINT, blocks=BIGINT, **dict.fromkeys(_WORD_COLUMNS, BIGINT)
)


def build_bloom_filter(history: DataFrame) -> DataFrame:
    """Build a Bloom filter of the history's `hash_row` values. Every row stores the block count in `blocks`."""
    num_blocks = history.count() // _FINGERPRINTS_PER_BLOCK + 1
    # A task rarely sees the same block twice, so shuffling the hashes is cheaper than shuffling partial aggregates.
    hashed = (
        history.select("hash_row")
        .withColumns(_hash_columns(num_blocks))
        .drop("hash_row")
        .repartition("block")
    )
    words = [bit_or(mask).alias(word) for word, mask in _bits_by_word().items()]
    return hashed.groupBy("block").agg(
        lit(num_blocks).cast("bigint").alias("blocks"), *words
    )


def with_maybe_seen(versions: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add `maybe_seen`, which is false only if the row's `hash_row` is definitely not in the filter."""
    first_block = bloom_filter.select("blocks").first()
    if first_block is None:
        return versions.withColumn("maybe_seen", lit(False))
    all_bits_set = reduce(
        and_,
        (col(word).bitwiseAND(mask) != 0 for word, mask in _bits_by_word().items()),
    )
    hashed = versions.withColumns(_hash_columns(first_block["blocks"]))
    # When `versions` is small, semi-joining first avoids shuffling the whole filter.
    matching_blocks = bloom_filter.join(hashed, "block", "left_semi")
    maybe_seen = all_bits_set.eqNullSafe(True).alias("maybe_seen")
    return hashed.join(matching_blocks, "block", "left").select(
        *versions.columns, maybe_seen
    )


def _hash_columns(num_blocks: int) -> dict[str, Column]:
    return {
        "block": pmod(xxhash64("hash_row"), lit(num_blocks)),
        "bit_choices": xxhash64(lit("bits"), "hash_row"),
    }


def _bits_by_word() -> dict[str, Column]:
    """Return a single-bit mask per word, each derived from a separate six-bit slice of `bit_choices`."""
    one = lit(1).cast("bigint")
    return {
        word: call_function(
            "shiftleft",
            one,
            shiftright("bit_choices", 6 * index).bitwiseAND(63).cast("int"),
        )
        for index, word in enumerate(_WORD_COLUMNS)
    }
