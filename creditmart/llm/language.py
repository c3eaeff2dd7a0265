"""Language identification using multinomial naive Bayes over hashed character n-grams."""

import sys
import unicodedata
import uuid
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit

from creditmart.llm.arrays import Ragged, sizes_to_offsets, text_bytes
from creditmart.llm.workers import ship_package, slice_batches, make_text_udf
from creditmart.operators.columns import pushdown_barrier

UNDETERMINED = "und"
LONGEST_NGRAM = 3
FEATURE_BITS = 17
MAX_LANGUAGES = 256
# A language's common n-grams are the most frequent ones that together cover this fraction of its text.
COMMON_FEATURE_COVERAGE = 0.999

_NUM_FEATURES = 1 << FEATURE_BITS
_LANGUAGES_PER_FLUSH = 32
_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build a normalization table and a letter mask, both indexed by code point.

    Normalization lowercases letters, keeps combining marks and maps everything else to a space.
    """
    char_map = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
    is_letter = np.zeros(sys.maxunicode + 1, bool)
    for code_point in range(sys.maxunicode + 1):
        category = unicodedata.category(chr(code_point))[0]
        if category in "LM":
            char_map[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )
    return char_map, is_letter


def _extract_features(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return the hashes of the n-grams starting at each character, and whether each text contains a letter."""
    char_map, is_letter = _build_character_tables()
    padded = [
        f" {row.tobytes().decode(errors='replace')} "
        for row in text_bytes(texts).rows()
    ]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    offsets = sizes_to_offsets([len(text) for text in padded])
    has_letter = np.logical_or.reduceat(is_letter.take(code_points), offsets[:-1])

    # Collapse consecutive spaces and end each n-gram at its first non-leading space, so none spans two words or texts.
    chars = char_map.take(code_points)
    chars, offsets = Ragged(chars, offsets).where(
        (chars != _SPACE) | (np.roll(chars, -1) != _SPACE)
    )
    features = np.empty((len(chars), LONGEST_NGRAM), np.uint32)
    lookahead = np.concatenate([chars, np.full(LONGEST_NGRAM, _SPACE, np.uint32)])
    rolling_hash = np.zeros(len(chars), np.uint32)
    word_ended = np.zeros(len(chars), bool)
    for shift in range(LONGEST_NGRAM):
        char = np.where(
            word_ended, np.uint32(_SPACE), lookahead[shift : shift + len(chars)]
        )
        word_ended |= (char == _SPACE) & (shift > 0)
        rolling_hash = (rolling_hash + char) * _HASH_MULTIPLIER
        rolling_hash ^= rolling_hash >> np.uint32(15)
        features[:, shift] = (rolling_hash * _HASH_MULTIPLIER) >> np.uint32(
            32 - FEATURE_BITS
        )
    return Ragged(features.ravel(), offsets * LONGEST_NGRAM), has_letter


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts by language and feature, flushing once ``_LANGUAGES_PER_FLUSH`` languages are buffered."""
    totals: dict[str, np.ndarray] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        while totals:
            language, counts = totals.popitem()
            seen = np.flatnonzero(counts)
            yield pa.record_batch(
                [pa.repeat(language, len(seen)), seen, counts[seen]],
                ["lang", "feature", "count"],
            )

    for batch in slice_batches(batches):
        languages = batch["lang"].dictionary_encode()
        for code, language in enumerate(languages.dictionary.to_pylist()):
            features, _ = _extract_features(
                batch["text"].filter(languages.indices.to_numpy() == code)
            )
            totals[language] = totals.get(language, 0) + np.bincount(
                features.values, minlength=_NUM_FEATURES
            )
            if len(totals) >= _LANGUAGES_PER_FLUSH:
                yield from flush()
    yield from flush()


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: sorted languages with their log priors, feature log probabilities and common-feature masks."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    is_usual: np.ndarray

    def _predict(self, texts: pa.Array) -> pa.Array:
        best, (score, familiarity) = np.full(len(texts), len(self.languages)), np.zeros(
            (2, len(texts))
        )
        if self.languages and len(texts):
            features, has_letter = _extract_features(texts)
            feature_ids = features.values.astype(np.intp)
            log_likelihoods = [
                Ragged(row.take(feature_ids), features.offsets).sums()
                for row in self.log_probabilities
            ]
            # Every character appears in n-grams of each length, so average the log likelihoods over the lengths.
            log_joint = (
                np.array(log_likelihoods, np.float64).T / LONGEST_NGRAM
                + self.log_priors
            )
            posterior = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
            longest_ngrams = Ragged(
                feature_ids[LONGEST_NGRAM - 1 :: LONGEST_NGRAM],
                features.offsets // LONGEST_NGRAM,
            )
            is_common = self.is_usual[
                np.repeat(log_joint.argmax(axis=1), longest_ngrams.sizes),
                longest_ngrams.values,
            ]
            familiarity = (
                has_letter
                * longest_ngrams.where(is_common).sizes
                / np.maximum(longest_ngrams.sizes, 1)
            )
            best = np.where(has_letter, log_joint.argmax(axis=1), best)
            score = np.where(has_letter, posterior, 0)
        predictions = pa.array([*self.languages, UNDETERMINED]).take(best)
        return pa.StructArray.from_arrays(
            [predictions, score, familiarity], ["lang_pred", "score", "familiarity"]
        )

    def predict(self, spark: SparkSession, text: Column | str) -> Column:
        """Return a struct of lang_pred, its posterior probability (``score``) and familiarity, based on the full text.

        The posterior only compares the trained languages, so it is near 1 even for a text in an unknown language.
        Use ``familiarity`` to detect those: the fraction of the text's longest n-grams that are common in lang_pred.

        Ties are broken by language name. A text that is null or has no letters gets ``und`` with score 0, as does
        every text if the model has no languages.
        """
        broadcast_model = spark.sparkContext.broadcast(self)
        schema = "lang_pred string, score double, familiarity double"
        return make_text_udf(
            spark, lambda texts: broadcast_model.value._predict(texts), schema
        )(text)


def _common_feature_mask(counts: np.ndarray) -> np.ndarray:
    sorted_counts = np.sort(counts)
    cumulative = np.cumsum(sorted_counts, dtype=np.float64)
    return (
        counts
        >= sorted_counts[
            np.searchsorted(cumulative, (1 - COMMON_FEATURE_COVERAGE) * cumulative[-1])
        ]
    )


def fit_language_model(
    docs: DataFrame, smoothing: float = 0.1, max_languages: int = MAX_LANGUAGES
) -> LanguageModel:
    """Fit a model on the rows with a non-null ``lang`` and a letter in their ``text``; other columns are ignored.

    Duplicate rows are counted each time. The model takes half a megabyte per language and is broadcast, so exceeding
    ``max_languages`` raises ``ValueError``. Empty input gives a model with no languages.
    """
    ship_package(docs.sparkSession)
    labelled = docs.select(col("lang").cast("string"), "text").where(
        col("lang").isNotNull()
    )
    labelled = labelled.where(col("text").rlike(r"\p{L}"))
    language_counts = sorted(
        labelled.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(language_counts) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    languages = [language for language, _ in language_counts]

    counts = labelled.mapInArrow(
        _count_features, "lang string, feature long, count long"
    )
    counts = counts.groupBy("lang", "feature").agg(F.sum("count").alias("count"))
    language_index = (
        array_position(lit(languages).cast("array<string>"), col("lang")) - 1
    )
    cells = counts.select(language_index.alias("place"), "feature", "count").toArrow()
    matrix = np.zeros((len(languages), _NUM_FEATURES), np.float32)
    matrix[cells["place"].to_numpy(), cells["feature"].to_numpy()] = cells[
        "count"
    ].to_numpy()
    is_common = np.array(list(map(_common_feature_mask, matrix)))

    # Ignore features not seen in any language; smoothing would otherwise favour the language with the least text.
    is_seen = matrix.any(axis=0)
    matrix += smoothing
    matrix = np.log(matrix / matrix[:, is_seen].sum(axis=1, keepdims=True)) * is_seen
    doc_counts = np.array([count for _, count in language_counts], np.float64)
    return LanguageModel(
        languages, np.log(doc_counts / max(doc_counts.sum(), 1)), matrix, is_common
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.6,
    min_familiarity: float = 0.6,
) -> DataFrame:
    """Keep the rows confidently classified as one of ``languages`` (default: all in the model), with all columns.

    A row is dropped if its prediction is below ``min_score`` or ``min_familiarity``. Raises ``ValueError`` if a
    requested language is not in the model, or if the model has no languages and ``docs`` is not empty.
    """
    target_languages = model.languages if languages is None else sorted(languages)
    if unknown := [
        language for language in target_languages if language not in model.languages
    ]:
        raise ValueError(f"the model has not learnt {', '.join(unknown)}")
    if not model.languages and not docs.isEmpty():
        raise ValueError(
            "the model has learnt no language; some rows need a lang and a text with a letter"
        )
    temp_col = f"language_{uuid.uuid4().hex}"
    prediction = col(temp_col)
    scored = docs.withColumn(
        temp_col, pushdown_barrier(model.predict(docs.sparkSession, "text"))
    )
    is_confident = (prediction["score"] >= min_score) & (
        prediction["familiarity"] >= min_familiarity
    )
    return scored.where(
        prediction["lang_pred"].isin(target_languages) & is_confident
    ).drop(temp_col)
