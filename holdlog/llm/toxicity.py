"""Toxicity scoring with a factorization machine over hashed terms.

In addition to a weight per term, the model learns pairwise interactions: an insult combined with a mention
of a group can score higher than the two do separately. Terms are lowercase words and their stems.

The training sample and the vocabulary are both bounded in size. Scoring covers all texts and requires
no shuffle.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    greatest,
    lit,
    log,
    log1p,
    tanh,
    when,
    xxhash64,
)

from holdlog.llm.arrays import (
    Words,
    lengths_to_offsets,
    distinct,
    hash_strings,
    normalize_to_letters,
    make_list_array,
    map_texts,
    mix64,
    segment_ids,
)
from holdlog.llm.corpus import select_id_and_text
from holdlog.llm.factorization import FactorizationMachine
from holdlog.storage.workspace import materialize

_STEM_LENGTHS = (3, 4, 5)
# Feature scale for a term that, on its own, shows no association with the label.
_MIN_TERM_SCALE = 0.03


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary of sorted term hashes (`terms`) and the factorization machine that uses them as features."""

    terms: np.ndarray
    machine: FactorizationMachine

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic, assuming balanced classes."""

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.machine.probabilities(_term_presence_matrix(texts, self.terms))
            )

        return map_texts(text, score_batch, "double")


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 4096,
    rank: int = 8,
    steps: int = 600,
    penalty: float = 0.3,
    seed: int = 0,
) -> ToxicityModel:
    """Train on the texts in `docs` whose `doc_id` has a `toxic` label of 0 or 1 in `labels`.

    Samples at most `max_examples` documents, half per class, by a hash of their ID.
    Half of `max_terms` goes to the most frequent terms and half to those most associated with the label.
    Examples are collected to the driver as one bit per term. A `rank` of 0 disables pairwise interactions.

    Null labels and labels without a document are ignored. An ID or text with conflicting labels is
    treated as toxic, and identical texts are deduplicated. If either class is missing, every text gets
    the same score: the fraction of toxic examples with add-one smoothing.
    """
    examples = materialize(_sample_training_examples(docs, labels, max_examples, seed))
    class_counts = dict(examples.groupBy("toxic").count().collect())
    n_clean = class_counts.get(0, 0)
    n_toxic = class_counts.get(1, 0)
    if not n_clean or not n_toxic:
        prior = np.log([(n_toxic + 1) / (n_clean + 1)])
        empty = np.zeros(0)
        return ToxicityModel(
            empty.astype(np.int64),
            FactorizationMachine(empty, prior, empty, np.zeros((0, 0))),
        )
    terms, scales = _select_vocabulary(examples, n_clean, n_toxic, max_terms)

    def pack_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                row.tobytes()
                for row in np.packbits(_term_presence_matrix(texts, terms), axis=1)
            ],
            pa.binary(),
        )

    packed = examples.select(
        map_texts(col("text"), pack_features, "binary").alias("terms"), "toxic"
    ).toArrow()
    packed = packed.sort_by([("toxic", "ascending"), ("terms", "ascending")])
    features = np.frombuffer(b"".join(packed["terms"].to_pylist()), np.uint8).reshape(
        len(packed), -1
    )
    machine = FactorizationMachine.fit(
        features, packed["toxic"].to_numpy(), scales, rank, steps, penalty, seed
    )
    return ToxicityModel(terms, machine)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return `doc_id`, a `score` in [0, 1] and `predicted` (1 if `score` >= `threshold`, else 0) for each row.

    The score depends only on the text, which is not truncated. Null and empty texts get the model's bias.
    IDs are passed through, so duplicate rows and null IDs are preserved. Empty input returns no rows.
    """
    scored = select_id_and_text(docs).select(
        "doc_id", model.score(col("text")).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    typed_labels = labels.select(col("doc_id").cast("long"), col("toxic").cast("int"))
    doc_labels = typed_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sort_keys = [xxhash64(lit(seed), "doc_id"), "doc_id"]
    clean, toxic = (
        doc_labels.where(col("toxic") == label)
        .orderBy(*sort_keys)
        .limit(max_examples // 2)
        for label in (0, 1)
    )
    # At most max_examples rows are broadcast. If an ID has several texts, keep the one that sorts first.
    sampled = select_id_and_text(docs).join(broadcast(clean.union(toxic)), "doc_id")
    deduplicated = sampled.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    return deduplicated.groupBy("text").agg(F.max("toxic").alias("toxic"))


def _select_vocabulary(
    examples: DataFrame, n_clean: int, n_toxic: int, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted terms and their scales: roughly the probability of a real association with the label.

    A term's `evidence` is the log-likelihood ratio of per-class rates against a single pooled rate. `rivals`
    counts the terms that are at least as frequent. With that many comparisons, some reach an evidence of
    log(rivals) by chance, so that level maps to a probability of 0.5.
    """
    terms = examples.select(
        "toxic",
        explode(map_texts(col("text"), _distinct_terms, "array<long>")).alias("term"),
    )
    term_counts = terms.groupBy("term").agg(
        F.count("*").alias("texts"), F.sum("toxic").alias("toxic")
    )

    def log_likelihood(successes: Column, trials: int) -> Column:
        return sum(
            when(count > 0, count * log(count / trials)).otherwise(0.0)
            for count in (successes, trials - successes)
        )

    doc_freq = col("texts")
    toxic_freq = col("toxic")
    per_class_log_likelihood = log_likelihood(toxic_freq, n_toxic) + log_likelihood(
        doc_freq - toxic_freq, n_clean
    )
    log_likelihood_ratio = (
        per_class_log_likelihood - log_likelihood(doc_freq, n_clean + n_toxic)
    ).alias("evidence")
    term_stats = materialize(term_counts.select("term", "texts", log_likelihood_ratio))
    frequent, informative = (
        term_stats.orderBy(desc(key), "term").limit(max_terms // 2)
        for key in ("texts", "evidence")
    )
    # The unpartitioned window has one row per document frequency, so it is bounded by the number of examples.
    freq_ranks = (
        term_stats.groupBy("texts")
        .count()
        .withColumn("rivals", F.sum("count").over(Window.orderBy(doc_freq.desc())))
    )
    probability = (1 + tanh((col("evidence") - log1p("rivals")) / 2)) / 2
    scale = greatest(probability, lit(_MIN_TERM_SCALE)).alias("scale")
    selected = (
        frequent.union(informative)
        .join(broadcast(freq_ranks), "texts")
        .select("term", scale)
        .toArrow()
    )
    terms, first_indices = np.unique(selected["term"].to_numpy(), return_index=True)
    return terms, selected["scale"].to_numpy()[first_indices]


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word and stem hashes per distinct word, each word's index into them, and the text offsets."""
    words = Words.of(normalize_to_letters(texts))
    unique_words, word_indices = distinct(words.spellings)
    hashes = [hash_strings(unique_words)]
    for stem_length in _STEM_LENGTHS:
        stems, stem_indices = distinct(
            pc.utf8_slice_codeunits(
                unique_words.cast(pa.large_string()), 0, stem_length
            )
        )
        hashes.append(mix64(hash_strings(stems))[stem_indices])
    return np.column_stack(hashes).view(np.int64), word_indices, words.bounds


def _distinct_terms(texts: pa.Array) -> pa.ListArray:
    hashes, word_indices, offsets = _hash_terms(texts)
    terms_by_doc = [
        np.unique(hashes[word_indices[start:stop]]) for start, stop in pairwise(offsets)
    ]
    return make_list_array(
        np.concatenate(terms_by_doc),
        lengths_to_offsets([len(terms) for terms in terms_by_doc]),
    )


def _term_presence_matrix(texts: pa.Array, terms: np.ndarray) -> np.ndarray:
    """Return a boolean document-term matrix for the sorted `terms`."""
    hashes, word_indices, offsets = _hash_terms(texts)
    # Map out-of-vocabulary terms to an extra column, which is dropped on return.
    columns = (
        pc.index_in(hashes.ravel(), pa.array(terms))
        .fill_null(len(terms))
        .to_numpy()
        .reshape(hashes.shape)
    )
    presence = np.zeros((len(texts), len(terms) + 1), bool)
    presence[segment_ids(offsets)[:, None], columns[word_indices]] = True
    return presence[:, :-1]
