"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All stages except the last
preserve the ``documents`` schema. Each result is materialized before the next stage reads it, so losing an executor
recomputes at most part of one stage. Earlier intermediate results are then released.

Every stage processes texts of any length without truncation, treats null text as empty, and returns no rows for empty
input. Extra columns, regardless of name, pass through the first four stages unchanged and are ignored by the last.
"""

from pyspark.sql import DataFrame, SparkSession

from creditmart.llm import jaccard, language, mixing, quality
from creditmart.llm.queries import pack, read_table, build_standard_mix_plan
from creditmart.scratch import materialize, tracked_scratch

# Languages to keep in the corpus; None keeps every language that appears in the document labels.
LANGUAGES: tuple[str, ...] | None = None


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier fitted on the labelled ones.

    Duplicate texts get the same score. Scores equal to the threshold pass. If there are no labels, all rows are kept.
    """
    return quality.filter_by_quality(
        docs, quality.fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents whose predicted language is not in ``LANGUAGES`` or is ambiguous, such as in a tie.

    The model is trained on rows with a ``lang`` and predicts from the text alone. Fails if no row has a ``lang``.
    """
    return language.filter_by_language(
        docs, language.fit_language_model(docs), LANGUAGES
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group.

    Null ids sort last, identical rows are kept once, and a text with no words forms its own group.
    """
    return jaccard.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Upsampled copies keep the original id.

    Null counts as a regular source, texts with no words are dropped, and identical rows get the same number of copies.
    """
    return mixing.apply_mix_plan(docs, build_standard_mix_plan(mixing.sizes(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack token ids into sequences with similar documents adjacent, returning one row per document chunk.

    Ties are broken by doc_id. Each copy of a duplicate row is packed apart from the others and numbered in ``copy``.
    """
    return pack(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_language),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the materialized output of the last."""
    docs = read_table(spark, sf_dir, "documents")
    with tracked_scratch(spark) as release_scratch:
        for _, stage in STAGES:
            docs, _ = materialize(stage(spark, docs, sf_dir))
            release_scratch(keep_last=1)
    return docs
