"""Near-duplicate document detection using b-bit MinHash over word shingles.

1. Documents with identical shingle sets are linked directly and deduplicated to one representative.
2. Documents that share an LSH band are candidates. A band's *hub* is its minimum document id. All bands
   with the same hub form a *candidate group*, so every candidate pair falls within one group.
3. Within a group, similarity is estimated from bit counts on the packed signatures. Only documents that
   pass this filter have their text read again, and each edge is verified on the full shingle sets.
4. The connected components of the resulting graph are the near-duplicate clusters.

Pairs are never materialized: a task emits one edge per document. A large candidate group is split into
blocks, and each is compared with the first, which connects a true near-duplicate cluster in linear time.
Any members left unmatched are then compared with all other members, so that no edge is missed.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from holdlog.llm.arrays import lengths_to_offsets, distinct, concat_ranges
from holdlog.llm.components import connected_components
from holdlog.llm.corpus import (
    select_id_and_text,
    filter_kept_documents,
    prefilter_by_doc_id,
)
from holdlog.llm.minhash import MinHash
from holdlog.operators.joins import join_by_key
from holdlog.storage.workspace import materialize

DOCUMENTS_PER_BLOCK = 512
_SHINGLES_PER_BLOCK = 1 << 19


def find_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    docs_per_block: int = DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the minimum id in the cluster) and `kept` for each row.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text with fewer words than the shingle
    size yields one shingle, and long texts are not truncated. Null or blank texts have no shingles or edges.
    Rows that share an id are treated as one document with the edges of all its texts. Rows with a null id
    have no edges or component and are kept. Empty input returns no rows. `docs_per_block` limits how much
    a task compares at once and never affects the result.
    """
    return _compute_dedup_decisions(docs, minhash, docs_per_block).drop("text_key")


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the first document of each cluster, with all its columns. Duplicate rows are kept only once."""
    return filter_kept_documents(
        docs,
        materialize(_compute_dedup_decisions(docs, minhash, DOCUMENTS_PER_BLOCK)),
        xxhash64,
    )


def _compute_dedup_decisions(
    docs: DataFrame, minhash: MinHash, docs_per_block: int
) -> DataFrame:
    texts = select_id_and_text(docs)
    signatures = texts.select(
        "doc_id",
        xxhash64("text").alias("text_key"),
        minhash.sign(col("text")).alias("signed"),
    )
    signatures = materialize(signatures.select("doc_id", "text_key", "signed.*"))
    eligible_docs = signatures.where(isnotnull("doc_id") & (col("n_shingles") > 0))
    representatives = materialize(
        eligible_docs.groupBy("set_digest", "n_shingles", "bands", "signature").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("copies")
        )
    )
    duplicate_sets = representatives.where(col("copies") > 1).select(
        "set_digest", col("doc_id").alias("root")
    )
    exact_edges = join_by_key(
        eligible_docs, duplicate_sets, ["set_digest"], "inner"
    ).select("doc_id", "root")
    fuzzy_edges = _verify_candidate_pairs(
        texts,
        _find_candidates(representatives, minhash, docs_per_block),
        minhash,
        docs_per_block,
    )

    roots = connected_components(exact_edges.union(fuzzy_edges)).withColumnRenamed(
        "node", "doc_id"
    )
    with_roots = join_by_key(
        signatures.select("doc_id", "text_key", "n_shingles"), roots, ["doc_id"], "left"
    )
    component_id = coalesce("parent", "doc_id").alias("component_id")
    return with_roots.select(
        "doc_id", "n_shingles", component_id, isnull("parent").alias("kept"), "text_key"
    )


def _find_candidates(
    representatives: DataFrame, minhash: MinHash, docs_per_block: int
) -> DataFrame:
    """Return the documents that may have a match in each `hub` group, assigned to one `block` out of `blocks`."""
    doc_bands = representatives.select("doc_id", explode("bands").alias("band"))
    hubs = doc_bands.groupBy("band").agg(
        F.min("doc_id").alias("hub"), count("*").alias("members")
    )
    memberships = join_by_key(
        doc_bands, hubs.where(col("members") > 1).drop("members"), ["band"], "inner"
    )
    # A document has at most one hub per band.
    doc_hubs = memberships.groupBy("doc_id").agg(collect_set("hub").alias("hubs"))
    columns = ["doc_id", "set_digest", "n_shingles"]
    members = materialize(
        representatives.join(doc_hubs, "doc_id").select(
            explode("hubs").alias("hub"), *columns, "signature"
        )
    )

    block_counts = members.groupBy("hub").agg(
        _block_count(lit(True), docs_per_block).alias("blocks")
    )
    with_blocks = join_by_key(members, block_counts, ["hub"], "inner").withColumn(
        "block", _block_index(col("blocks"))
    )

    def filter_by_estimated_similarity(block: pa.Table) -> pa.Table:
        if block["blocks"][0].as_py() == 1:
            signatures = minhash.unpack(block["signature"])
            is_candidate_pair = (
                minhash.estimate(signatures[:, None], signatures)
                >= minhash.least_estimate
            )
            return block.filter(is_candidate_pair.sum(axis=1) > 1)
        return block

    return materialize(
        with_blocks.groupBy("hub", "block").applyInArrow(
            filter_by_estimated_similarity, with_blocks.schema
        )
    )


def _verify_candidate_pairs(
    texts: DataFrame, candidates: DataFrame, minhash: MinHash, docs_per_block: int
) -> DataFrame:
    """Return (`doc_id`, `root`) edges with the same connected components as the verified candidate pairs."""
    shingled = prefilter_by_doc_id(texts, candidates).select(
        "doc_id", minhash.shingle(col("text")).alias("set")
    )
    candidate_sets = shingled.select("doc_id", "set.*").join(
        candidates, "doc_id", "left_semi"
    )
    shingle_sets = materialize(candidate_sets.dropDuplicates(["doc_id", "set_digest"]))

    # Compare every block with block 0, so members that match the same document in block 0 get the same root.
    last_block = col("blocks") - 1
    tiles = when(
        col("block") == 0, sequence(least(last_block, lit(1)), last_block)
    ).otherwise(array("block"))
    tiled = candidates.withColumn("root", col("doc_id")).withColumn(
        "tile", explode(tiles)
    )
    connected = materialize(_connect_within_tiles(tiled, shingle_sets, minhash))

    edges = connected.select("doc_id", "root")
    partially_compared = connected.where((col("blocks") > 2) & (col("block") > 0))
    if partially_compared.isEmpty():
        return edges
    tiled = _tile_unmatched_members(
        materialize(
            _prune_unmatchable_members(partially_compared, shingle_sets, minhash)
        ),
        docs_per_block,
    )
    return edges.union(
        _connect_within_tiles(tiled, shingle_sets, minhash).select("doc_id", "root")
    )


def _prune_unmatchable_members(
    members: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Drop members that have too many unshared shingles to reach the similarity threshold with any other.

    This never drops a true match, and it eliminates the large candidate groups caused by shared boilerplate.
    """
    join_keys = ["doc_id", "set_digest"]
    shingles = shingle_sets.join(members, join_keys, "left_semi").select(
        "doc_id", explode("shingles").alias("shingle")
    )
    doc_frequencies = shingles.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("holders")
    )
    unshared_counts = (
        doc_frequencies.where(col("holders") == 1)
        .groupBy("doc_id")
        .agg(count("*").alias("own"))
    )
    sizes = members.select(*join_keys, "n_shingles").distinct().groupBy("doc_id")
    sizes = sizes.agg(
        F.sum("n_shingles").alias("total"), F.min("n_shingles").alias("least")
    )
    unmatchable = unshared_counts.join(sizes, "doc_id").where(
        col("total") - col("own") < floor(minhash.threshold * col("least"))
    )
    return members.join(unmatchable, "doc_id", "left_anti")


def _tile_unmatched_members(members: DataFrame, docs_per_block: int) -> DataFrame:
    """Replicate members into one `tile` per pair of blocks to compare.

    Blocks of unmatched members (those outside the hub's largest component) are numbered first and paired
    with every other block.
    """
    component_sizes = members.groupBy("hub", "root").count()
    main_roots = component_sizes.groupBy("hub").agg(
        F.max(struct("count", "root")).root.alias("main_root")
    )
    members = materialize(join_by_key(members, main_roots, ["hub"], "inner"))
    is_unmatched = col("root") != col("main_root")
    block_counts = members.groupBy("hub").agg(
        _block_count(is_unmatched, docs_per_block).alias("stray"),
        _block_count(~is_unmatched, docs_per_block).alias("main"),
    )
    with_counts = join_by_key(
        members, block_counts.where(col("stray") > 0), ["hub"], "inner"
    )

    n_unmatched_blocks = col("stray")
    n_main_blocks = col("main")
    block = when(is_unmatched, _block_index(n_unmatched_blocks)).otherwise(
        n_unmatched_blocks + _block_index(n_main_blocks)
    )
    partner_blocks = sequence(
        lit(0),
        when(is_unmatched, n_unmatched_blocks + n_main_blocks).otherwise(
            n_unmatched_blocks
        )
        - 1,
    )
    paired = with_counts.withColumn("block", block).withColumn(
        "partner", explode(array_remove(partner_blocks, col("block")))
    )
    tile = least("block", "partner") * (n_unmatched_blocks + n_main_blocks) + greatest(
        "block", "partner"
    )
    return paired.select(
        "hub", tile.alias("tile"), "block", "doc_id", "set_digest", "signature", "root"
    )


def _block_count(condition: Column, docs_per_block: int) -> Column:
    total_shingles = F.sum(when(condition, col("n_shingles")))
    return ceil(
        greatest(
            count_if(condition) / docs_per_block, total_shingles / _SHINGLES_PER_BLOCK
        )
    )


def _block_index(n_blocks: Column) -> Column:
    return pmod(xxhash64("set_digest"), n_blocks)


def _connect_within_tiles(
    members: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Assign each connected component within a tile the `root` of its first member, ordered by block and id."""

    def assign_roots(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("block", "ascending"), ("doc_id", "ascending")])
        roots = tile["root"].to_numpy()
        root_indices = _find_component_roots(
            roots,
            minhash.unpack(tile["signature"]),
            tile["shingles"].combine_chunks(),
            minhash,
        )
        return tile.drop_columns(["root", "shingles"]).append_column(
            "root", pa.array(roots[root_indices])
        )

    return (
        members.join(shingle_sets, ["doc_id", "set_digest"])
        .groupBy("hub", "tile")
        .applyInArrow(assign_roots, members.schema)
    )


def _find_component_roots(
    roots: np.ndarray,
    signatures: np.ndarray,
    shingle_sets: pa.ListArray,
    minhash: MinHash,
) -> np.ndarray:
    """Label each row with the index of the first row in its component. Already connected pairs are skipped."""
    _, first_indices, inverse_indices = np.unique(
        roots, return_index=True, return_inverse=True
    )
    labels = first_indices[inverse_indices]
    distinct_shingles, shingle_ids = distinct(shingle_sets.flatten())
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    offsets = lengths_to_offsets(sizes)
    in_current_row = np.zeros(len(distinct_shingles), bool)
    for row in range(len(roots) - 1):
        candidates = row + 1 + np.flatnonzero(labels[row + 1 :] != labels[row])
        candidates = candidates[
            minhash.estimate(signatures[row], signatures[candidates])
            >= minhash.least_estimate
        ]
        if not len(candidates):
            continue
        row_shingle_ids = shingle_ids[offsets[row] : offsets[row + 1]]
        in_current_row[row_shingle_ids] = True
        is_shared = in_current_row[
            shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
        ]
        in_current_row[row_shingle_ids] = False
        n_shared = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        labels_to_merge = labels[
            [
                row,
                *candidates[
                    minhash.is_similar(
                        n_shared, sizes[row] + sizes[candidates] - n_shared
                    )
                ],
            ]
        ]
        labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return labels
