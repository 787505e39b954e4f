"""Tests for shared corpus utilities, including word splitting, the Bloom filter and connected components."""

import pickle
import subprocess
import sys

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql.functions import col, sha2, spark_partition_id

from holdlog.llm import arrays
from holdlog.llm.bloom import BlockedBloom
from holdlog.llm.components import connected_components
from holdlog.llm.corpus import collect_at_most, repartition_for_cores
from holdlog.llm.language import LanguageIdentifier
from holdlog.llm.minhash import MinHash
from holdlog.llm.sentence_pieces import UnigramModel
from holdlog.llm.toxicity import ToxicityModel
from tests.compare import assert_rows_equal


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text(" \t\n\x0b\x0c\r\x08\x0e\xa0aé"), max_size=6),
    st.integers(0, 2),
)
def test_words_are_split_on_ascii_whitespace(texts, offset):
    words = arrays.Words.of(pa.array(texts, pa.string())[offset:])
    result = arrays.make_list_array(words.spellings, words.bounds).to_pylist()
    assert result == [(text or "").encode().split() for text in texts[offset:]]


def test_text_slices_cover_batch_with_bounded_size():
    texts = pa.array(["x" * 500_000] * 9 + [None, "y" * 5_000_000, ""])
    chunks = [texts[text_slice] for text_slice in arrays.iter_text_slices(texts)]
    assert pa.concat_arrays(chunks) == texts
    assert max(len(chunk) for chunk in chunks) <= 5


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates, non_members = BlockedBloom.of(spark.range(5_000), "id").split(
        spark.range(105_000), "id"
    )
    assert non_members.where("id < 5000").isEmpty()
    assert 5_000 <= candidates.count() < 5_300
    assert candidates.count() + non_members.count() == 105_000


def test_connected_components_of_shuffled_chain_and_large_star(spark):
    chain = [(37 * i % 40, 37 * (i + 1) % 40) for i in range(39)]
    star = [(5_000, leaf) for leaf in range(100, 3_000)]
    result = connected_components(
        spark.createDataFrame([*chain, *star, (70, 70)], "one long, other long")
    )
    assert_rows_equal(
        result,
        [
            *((node, 0) for node in range(1, 40)),
            *((node, 100) for node in [*range(101, 3_000), 5_000]),
        ],
    )


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "things")) == 3
    with pytest.raises(ValueError, match="more than 2 things"):
        collect_at_most(spark.range(3), 2, "things")


def test_repartition_for_cores_splits_single_row_group_and_is_idempotent(
    spark, tmp_path
):
    df = spark.range(0, 40_000, 1, 1).select(
        "id", sha2(col("id").cast("string"), 512).alias("text")
    )
    df.write.parquet(str(tmp_path / "docs"))
    repartitioned = repartition_for_cores(spark.read.parquet(str(tmp_path / "docs")))
    assert (
        repartitioned.select(spark_partition_id()).distinct().count()
        == spark.sparkContext.defaultParallelism
    )
    assert sorted(repartitioned.collect()) == df.collect()
    assert repartition_for_cores(repartitioned) is repartitioned


def test_classes_sent_to_executors_unpickle_without_package_installed(tmp_path):
    serialized = cloudpickle.dumps(
        [LanguageIdentifier, MinHash, ToxicityModel, UnigramModel],
        pickle.HIGHEST_PROTOCOL,
    )
    script = "import pickle, sys; sys.modules['holdlog'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=serialized, cwd=tmp_path, check=True
    )
