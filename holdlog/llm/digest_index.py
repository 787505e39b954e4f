"""An index of previously seen text digests, stored as a table of minimal perfect hash functions.

Distinct digests are hash-partitioned into shards of a few thousand. Each shard is one row containing its
perfect hash function and slots that store each full digest with its canonical ID, the minimum `doc_id` for
that digest. Tasks hold at most one shard at a time and nothing is broadcast, so the index scales to any size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence, xxhash64

from holdlog.llm.arrays import to_bytes
from holdlog.llm.perfect_hash import PerfectHash

DIGESTS_PER_SHARD = 4096
_DIGEST_WORDS = 4
_SHARD_SCHEMA = "shard long, n_shards long, bits binary, level_bytes array<long>, digests binary, winners array<long>"


@dataclass(frozen=True)
class DigestIndex:
    shards: DataFrame
    n_shards: int

    @classmethod
    def write(
        cls, df: DataFrame, path: str, digests_per_shard: int = DIGESTS_PER_SHARD
    ) -> "DigestIndex":
        """Index each row's 32-byte `digest` and `doc_id`, writing to a new Parquet directory at `path`."""
        n_shards = df.count() // digests_per_shard + 1

        def build_shard(entries: pa.Table) -> pa.Table:
            keys = _digests_to_words(entries["digest"])
            perfect_hash = PerfectHash.of(keys)
            slot_order = np.argsort(perfect_hash.slots(keys))
            shard = {
                "shard": entries["shard"][0].as_py(),
                "n_shards": n_shards,
                "digests": keys[slot_order].tobytes(),
            }
            shard |= {
                "bits": perfect_hash.bits,
                "level_bytes": perfect_hash.level_bytes,
            }
            return pa.Table.from_pylist(
                [shard | {"winners": entries["doc_id"].to_numpy()[slot_order]}]
            )

        entries = (
            df.dropna(subset="doc_id")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("doc_id"))
        )
        entries.withColumn("shard", _shard_id(n_shards)).groupBy("shard").applyInArrow(
            build_shard, _SHARD_SCHEMA
        ).write.parquet(path)
        return cls.read(df.sparkSession, path)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "DigestIndex":
        shards = spark.read.schema(_SHARD_SCHEMA).parquet(path)
        first_row = shards.select("n_shards").first()
        return cls(shards, first_row.n_shards if first_row else 1)

    def look_up(self, queries: DataFrame, expected_queries: int) -> DataFrame:
        """Add the canonical ID as `winner_id` to `queries` (one row per `digest`), or null if the digest is not indexed.

        When queries outnumber index entries, they are salted and each shard is replicated once per salt value.
        """
        n_salts = expected_queries // (self.n_shards * DIGESTS_PER_SHARD) + 1
        salt = pmod(F.hash("digest"), lit(n_salts)).cast("long")
        salted_queries = queries.withColumns(
            {"shard": _shard_id(self.n_shards), "lane": salt}
        )
        replicated_shards = self.shards.withColumn(
            "lane", explode(sequence(lit(0).cast("long"), lit(n_salts - 1)))
        )
        output_schema = salted_queries.withColumn(
            "winner_id", lit(None).cast("long")
        ).schema
        cogrouped = salted_queries.groupBy("shard", "lane").cogroup(
            replicated_shards.groupBy("shard", "lane")
        )
        return cogrouped.applyInArrow(_lookup_in_shard, output_schema).drop(
            "shard", "lane"
        )


def _shard_id(n_shards: int) -> Column:
    return pmod(xxhash64("digest"), lit(n_shards))


def _digests_to_words(digests: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(
        to_bytes(digests.combine_chunks())[0].tobytes(), "<u8"
    ).reshape(-1, _DIGEST_WORDS)


def _lookup_in_shard(queries: pa.Table, shard: pa.Table) -> pa.Table:
    if not len(queries) or not len(shard):
        return queries.append_column("winner_id", pa.nulls(len(queries), pa.int64()))
    keys = _digests_to_words(queries["digest"])
    slots = PerfectHash(
        shard["bits"][0].as_py(), shard["level_bytes"][0].as_py()
    ).slots(keys)
    is_member = (slots >= 0) & (_digests_to_words(shard["digests"])[slots] == keys).all(
        axis=1
    )
    return queries.append_column(
        "winner_id",
        pa.array(shard["winners"][0].values.to_numpy()[slots], mask=~is_member),
    )
