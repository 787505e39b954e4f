"""Document-level language identification with one Kneser-Ney character model per language.

A text is assigned the language whose model has the lowest cross-entropy (bits per character). It is
rejected if that cross-entropy is far above what is typical for the language. The rejection thresholds
are calibrated on held-out training texts.

Prediction needs no shuffle: the models are shipped with each task, and `max_ngrams` bounds their size.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    map_from_arrays,
    median,
    percentile,
    pmod,
    xxhash64,
)

from holdlog.llm.arrays import map_texts, make_struct_array
from holdlog.llm.corpus import select_id_and_text, row_struct
from holdlog.llm.kneser_ney import (
    CharacterModel,
    Ngrams,
    compute_surprisal,
    count_ngrams,
    fit_character_models,
)
from holdlog.storage.workspace import materialize

UNDETERMINED = "und"

_CALIBRATION_FOLDS = 10
# Bits per character above the language's median that are always allowed, however small the calibration set.
_MIN_REJECTION_THRESHOLD = 1.0
# Length in characters at which sampling noise adds as much cross-entropy variance as topic and style do.
_SHORT_TEXT_LENGTH = 100
_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean, bits_per_char double, n_letters long"

ColumnOrArray = Column | np.ndarray


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models, median bits per character (`typical`) and rejection thresholds on the excess (`limits`)."""

    order: int
    models: dict[str, CharacterModel]
    typical: dict[str, float]
    limits: dict[str, float]

    def predict(self, text: Column) -> Column:
        """Return a struct of the prediction fields described in `identify_languages`."""
        return map_texts(text, self._predict, _PREDICTION_SCHEMA)

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        ngrams = Ngrams.of(texts, self.order)
        lengths = np.diff(ngrams.bounds)
        has_letter = lengths > 0
        lang = np.full(len(texts), UNDETERMINED, object)
        bits_per_char = np.full(len(texts), np.nan)
        score = np.zeros(len(texts))
        rejected = ~has_letter
        if self.models:
            starts = ngrams.bounds[:-1][has_letter]
            n_chars = lengths[has_letter]
            surprisals = compute_surprisal(list(self.models.values()), ngrams.different)
            entropies = (
                np.array(
                    [
                        np.add.reduceat(bits.take(ngrams.places), starts)
                        for bits in surprisals
                    ]
                )
                / n_chars
            )
            best_idx = entropies.argmin(axis=0)
            min_entropy = entropies.min(axis=0)
            median_bits = np.array(
                [self.typical.get(name, 0.0) for name in self.models]
            )[best_idx]
            threshold = np.array(
                [self.limits.get(name, np.inf) for name in self.models]
            )[best_idx]
            excess_ratio = (
                np.maximum(_excess_bits_per_char(min_entropy, median_bits, n_chars), 0)
                / threshold
            )
            # Adjacent characters are highly correlated, so evidence grows only with the square root of the length.
            confidence = 1 / np.exp2((min_entropy - entropies) * np.sqrt(n_chars)).sum(
                axis=0
            )
            lang[has_letter], bits_per_char[has_letter] = (
                np.array(list(self.models), object)[best_idx],
                min_entropy,
            )
            score[has_letter], rejected[has_letter] = (
                confidence * 0.5 ** (excess_ratio**2),
                excess_ratio > 1,
            )
        return make_struct_array(
            lang_pred=pa.array(lang, pa.string()),
            score=score,
            rejected=rejected,
            bits_per_char=pa.array(bits_per_char, mask=np.isnan(bits_per_char)),
            n_letters=lengths,
        )


def fit_language_identifier(
    docs: DataFrame,
    order: int = 4,
    false_rejection_rate: float = 0.001,
    max_ngrams: int = 2_000_000,
) -> LanguageIdentifier:
    """Fit a language identifier on the `text` of all rows with a non-null `lang`.

    A tenth of the texts is first held out to calibrate the rejection thresholds, so that at most about
    `false_rejection_rate` of them are rejected. A language with no held-out texts rejects nothing. The
    final models are fitted on all texts.
    """
    labelled = docs.select(
        col("lang").cast("string"), col("text").cast("string")
    ).dropna()
    split_docs = labelled.withColumn(
        "held_back", pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0
    )
    counts = materialize(count_ngrams(split_docs, order))
    initial_models = fit_character_models(
        counts.where(~col("held_back")), order, max_ngrams
    )
    calibrated = _calibrate_thresholds(
        LanguageIdentifier(order, initial_models, {}, {}),
        split_docs.where("held_back"),
        false_rejection_rate,
    )
    return replace(calibrated, models=fit_character_models(counts, order, max_ngrams))


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score`, `rejected`, `bits_per_char` and `n_letters` for each row.

    `lang_pred` is the best-fitting language, even for a rejected text; ties go to the first by name.
    `score` is between 0 and 1. It decreases as the margin over other languages narrows and as the fit
    worsens, and is at most 0.5 for a rejected text. `n_letters` includes a space after each word.

    Only the text is used, without truncation. A text that is null or has no letters is `und` with score 0,
    and is rejected. If the identifier has no models, all texts are `und`, but only null or letterless ones
    are rejected. Ids pass through, so duplicate rows and null ids are preserved. Empty input returns no rows.
    """
    prediction = identifier.predict(col("text")).alias("prediction")
    return (
        select_id_and_text(docs)
        .select("doc_id", prediction)
        .select("doc_id", "prediction.*")
    )


def drop_unidentified(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Drop the rows that `identify_languages` rejects, preserving all columns."""
    return (
        select_id_and_text(docs, row_struct())
        .where(~identifier.predict(col("text")).rejected)
        .select("row.*")
    )


def _calibrate_thresholds(
    identifier: LanguageIdentifier, holdout: DataFrame, false_rejection_rate: float
) -> LanguageIdentifier:
    """Calibrate each language's median and rejection threshold on held-out texts.

    Duplicates count once, and texts whose label differs from the prediction are excluded. Rounding bounds
    the size of the percentile histograms.
    """
    predictions = holdout.select(
        "lang", identifier.predict(col("text")).alias("prediction")
    )
    predictions = materialize(predictions.select("lang", "prediction.*").distinct())
    by_lang = (
        predictions.where(col("lang") == col("lang_pred")).dropna().groupBy("lang")
    )
    medians = dict(by_lang.agg(median(F.round("bits_per_char", 2))).collect())
    if not medians:
        return identifier
    median_bits = map_from_arrays(lit(list(medians)), lit(list(medians.values())))[
        col("lang")
    ]
    excess = F.round(
        _excess_bits_per_char(col("bits_per_char"), median_bits, col("n_letters")), 2
    )
    threshold = greatest(
        percentile(excess, 1 - false_rejection_rate), lit(_MIN_REJECTION_THRESHOLD)
    )
    return replace(
        identifier, typical=medians, limits=dict(by_lang.agg(threshold).collect())
    )


def _excess_bits_per_char(
    bits: ColumnOrArray, median_bits: ColumnOrArray, length: ColumnOrArray
) -> ColumnOrArray:
    """Return the bits per character above the median, scaled down for short texts, which have higher variance."""
    return (bits - median_bits) / (1 + _SHORT_TEXT_LENGTH / length) ** 0.5
