"""A blocked Bloom filter, built and probed with DataFrame operations.

Each key sets one bit in each of the eight 64-bit words of a single block, so a probe takes one lookup. The
filter is capped at `MAX_BLOCKS`, which makes it safe to broadcast. Exceeding its capacity only raises the
false positive rate, passing more rows to the exact check downstream.
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# A 64 MB bit array holds 33 million keys at a 0.1% false positive rate.
MAX_BLOCKS = 1 << 20
_KEYS_PER_BLOCK = 32
_WORD_COLUMNS = [f"_word_{i}" for i in range(8)]


@dataclass(frozen=True)
class BlockedBloom:
    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls, df: DataFrame, key: str, max_blocks: int = MAX_BLOCKS
    ) -> "BlockedBloom":
        """Build a filter from the values in column `key`. `df` is counted eagerly and rescanned on each use."""
        n_blocks = min(df.count() // _KEYS_PER_BLOCK + 1, max_blocks, MAX_BLOCKS)
        one = lit(1).cast("long")
        words = [
            bit_or(call_function("shiftleft", one, bit)).alias(word)
            for word, bit in _bit_positions(key).items()
        ]
        return cls(
            df.groupBy(_block_index(key, n_blocks).alias("_block")).agg(*words),
            n_blocks,
        )

    def split(self, df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible matches and definite non-matches on `key`, without shuffling it."""
        probed = df.join(
            broadcast(self.blocks),
            _block_index(key, self.n_blocks) == col("_block"),
            "left",
        )
        bit_checks = [
            getbit(word, bit).eqNullSafe(1) for word, bit in _bit_positions(key).items()
        ]
        might_contain = reduce(operator.and_, bit_checks)
        return probed.where(might_contain).select(*df.columns), probed.where(
            ~might_contain
        ).select(*df.columns)


def _block_index(key: str, n_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(n_blocks))


def _bit_positions(key: str) -> dict[str, Column]:
    """Return the key's bit position in each word of its block."""
    second_hash = xxhash64(lit("bits"), key)
    return {
        word: shiftright(second_hash, 6 * i).bitwiseAND(63).cast("int")
        for i, word in enumerate(_WORD_COLUMNS)
    }
