"""Deduplicate fingerprints against the history without a full scan on every run.

The history consists of a large base and a few recent appends. Nearly every hold in a run was also ready in
the previous run, so its fingerprint is either in those appends or cached from an earlier match in the base.
The rest are checked against a Bloom filter of the base, which is scanned only for possible matches.

The cache and Bloom filter are stored in the history's folder. Losing them affects performance, not correctness.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from holdlog.operators import bloom
from holdlog.operators.snapshot import filter_new_versions
from holdlog.schemas import BIGINT, STRING, build_schema
from holdlog.storage.history import CONFIRMED, SUMMARY, HistoryTable
from holdlog.storage.table import Table
from holdlog.storage.workspace import materialize


class FingerprintIndex:
    def __init__(self, history: HistoryTable) -> None:
        commits = history.commits()
        spark = history.spark
        path = history.folder.path
        self._history = history
        self._settled_until = max(
            commit.version
            for commit in commits
            if commit.is_merged or commit is commits[0]
        )
        self._summary = Table(spark, f"{path}/{SUMMARY}", bloom.SCHEMA)
        self._confirmed = Table(
            spark,
            f"{path}/{CONFIRMED}",
            build_schema(hash_row=STRING, settled_until=BIGINT),
        )

    def unconfirmed(self, versions: DataFrame) -> DataFrame:
        """Return the versions found in neither the recent appends nor the confirmed fingerprint cache."""
        recent_hashes = self._history.read_after(self._settled_until).select("hash_row")
        return filter_new_versions(versions, recent_hashes.union(self._confirmations()))

    def unseen(self, unconfirmed: DataFrame) -> DataFrame:
        """Return the `unconfirmed` versions missing from the history, and cache the rest as confirmed."""
        hashes = unconfirmed.select("hash_row")
        base_commits = [
            commit
            for commit in self._history.commits()
            if commit.version <= self._settled_until
        ]
        if not self._may_be_summarized(hashes):
            base_commits = [
                commit
                for commit in base_commits
                if not self._summary.has(commit.version)
            ]
        if not base_commits:
            return unconfirmed
        matched = materialize(
            self._history.read_commits(base_commits)
            .select("hash_row")
            .join(hashes, "hash_row", "left_semi")
        )
        if matched.isEmpty():
            return unconfirmed
        write_cache = (
            self._confirmed.replace
            if self._confirmations().isEmpty()
            else self._confirmed.append
        )
        write_cache(
            matched.withColumn("settled_until", lit(self._settled_until).cast("bigint"))
        )
        return unconfirmed.join(matched, "hash_row", "left_anti")

    def summarize(self) -> None:
        """Rebuild the Bloom filter over the full history if it is out of date."""
        if not self._summary.has(self._history.version):
            self._summary.replace(
                bloom.build_bloom_filter(self._history.read()), self._history.version
            )

    def _confirmations(self) -> DataFrame:
        """Read the fingerprint cache. Compaction resets it, keeping its size near the number of ready holds."""
        return (
            self._confirmed.read()
            .where(col("settled_until") == self._settled_until)
            .select("hash_row")
        )

    def _may_be_summarized(self, hashes: DataFrame) -> bool:
        if self._summary.version is None:
            return False
        return (
            not bloom.with_maybe_seen(hashes, self._summary.read())
            .where(col("maybe_seen"))
            .isEmpty()
        )
