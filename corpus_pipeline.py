"""Build a mixed, tokenized training corpus from raw documents in five stages.

Each stage takes `(spark, docs, data_dir)` and processes the full output of the previous stage. All but the last
return rows of `docs` with every column unchanged, including any extra columns. Every stage accepts an empty
DataFrame, and texts are never truncated.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from holdlog.llm.corpus import get_tokenizer_path
from holdlog.llm.exact_copies import drop_exact_duplicates
from holdlog.llm.language import drop_unidentified, fit_language_identifier
from holdlog.llm.minhash import MinHash
from holdlog.llm.mixing import mix_sources
from holdlog.llm.near_copies import drop_near_duplicates
from holdlog.llm.queries import SOURCE_WEIGHTS, VOCABULARY_FILE, read_documents
from holdlog.llm.sentence_pieces import UnigramModel, encode_documents
from holdlog.session import build_session
from holdlog.storage.workspace import materialize, temporary_work


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages in `lang`.

    Rows with a null `lang` are excluded from training but still classified. Duplicate rows get the same result.
    """
    return drop_unidentified(docs, fit_language_identifier(docs))


def keep_first_of_equal_texts(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the lowest id (nulls last). Null text counts as empty."""
    return drop_exact_duplicates(docs)


def keep_first_of_similar_texts(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of near-duplicates, linked by 80% similarity on five-word shingles.

    Rows with no words or no id are never linked and are kept. Identical rows are reduced to one.
    """
    return drop_near_duplicates(docs, MinHash(threshold=0.8, shingle_words=5))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample each row zero to three times to match the source weights while preserving the corpus size.

    Null is treated as a separate source. Rows with no words are dropped, and duplicates are sampled equally often.
    """
    return mix_sources(docs, SOURCE_WEIGHTS, share=1.0, max_copies=3)


def encode_as_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode every row, including duplicates, as SentencePiece ids. Null text yields null; empty text yields no ids."""
    return encode_documents(
        docs, UnigramModel.from_file(get_tokenizer_path(VOCABULARY_FILE))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_first_of_equal_texts),
    ("minhash_near_dedup", keep_first_of_similar_texts),
    ("mix_sources", mix_to_weights),
    ("sentencepiece_encode", encode_as_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `data_dir`, materializing each stage's output as Parquet."""
    docs = read_documents(spark, data_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the encoded corpus")
    args = parser.parse_args()
    with temporary_work():
        run(build_session(), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
