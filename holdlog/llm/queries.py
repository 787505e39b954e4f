"""Predefined queries that run the corpus operators on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, sha2, trim

from holdlog.llm.corpus import (
    normalize_whitespace,
    repartition_for_cores,
    get_tokenizer_path,
)
from holdlog.llm.exact_copies import find_exact_duplicates
from holdlog.llm.language import fit_language_identifier, identify_languages
from holdlog.llm.minhash import MinHash
from holdlog.llm.mixing import plan_mix, repeating_weights
from holdlog.llm.near_copies import find_near_duplicates
from holdlog.llm.repeated_passages import remove_repeated_passages
from holdlog.llm.sentence_pieces import UnigramModel, encode_documents
from holdlog.llm.token_counts import count_tokens, read_word_pieces
from holdlog.llm.toxicity import fit_toxicity_model, score_toxicity

SOURCE_WEIGHTS = repeating_weights(5, 2, 1)
VOCABULARY_FILE = "piece_bpe_32k.model"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with enough partitions to use all cores."""
    return repartition_for_cores(read_table(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many times each document is sampled (at most three) for a mix the same size as the corpus."""
    return plan_mix(
        read_documents(spark, data_dir), SOURCE_WEIGHTS, share=1.0, max_copies=3
    )


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    model = UnigramModel.from_file(model_path or get_tokenizer_path(VOCABULARY_FILE))
    return encode_documents(read_documents(spark, data_dir), model)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in passages of 13+ words seen in earlier documents, and hash the remaining text."""
    deduplicated = remove_repeated_passages(
        read_documents(spark, data_dir), min_words=13
    )
    digest = sha2(trim(normalize_whitespace(col("text"))), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def word_piece_counts(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Count the WordPiece tokens in each document."""
    vocabulary = read_word_pieces(
        vocabulary_path or get_tokenizer_path(VOCABULARY_FILE)
    )
    return count_tokens(read_documents(spark, data_dir), vocabulary)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.85 on five-word shingles."""
    return find_near_duplicates(
        read_documents(spark, data_dir), MinHash(threshold=0.85, shingle_words=5)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One fifth of the documents are held out from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(0, of=5)
    predictions = identify_languages(
        docs, fit_language_identifier(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "rejected",
        "bits_per_char",
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts are identical after whitespace normalization."""
    groups = find_exact_duplicates(read_documents(spark, data_dir))
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels for one third of the documents are held out from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(1, of=3)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return score_toxicity(docs, model, threshold=0.7).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether a document belongs to the given fold. Documents with a null id belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
