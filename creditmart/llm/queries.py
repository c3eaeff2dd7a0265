"""Queries that run each corpus operator with its production settings, given a session and a folder of Parquet tables.

The folder contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic) and ``embeddings``
(vec_id, embedding). The queries return flat summaries; the underlying operators also produce texts, ids and files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    expr,
    format_string,
    get,
    length,
    sha2,
    size,
    transform,
    when,
)

from creditmart.llm import (
    jaccard,
    language,
    licenses,
    line_rules,
    mixing,
    neighbours,
    packing,
    periodic,
    prefix_trie,
    quality,
    records,
    substrings,
    toxicity,
)
from creditmart.llm.labelled import assign_fold, sample_training_data
from creditmart.llm.tokenizing import ID_TYPE, resolve_tokenizer_path
from creditmart.scratch import create_scratch_folder

END_ID = 2
RECORD_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
QUERY_EVERY = 50
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_COPIES = 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard.find_near_duplicate_groups(read_table(spark, folder, "documents"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licences mentioned in each document as comma-separated labels."""
    scanned = licenses.scan_licenses(read_table(spark, folder, "documents"))
    return scanned.withColumns(
        {name: array_join(name, ",") for name in ("base_labels", "labels")}
    ).drop("matches")


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, what line cleaning removes, and whether it passes the filters."""
    cleaned = line_rules.clean_lines(read_table(spark, folder, "documents"))
    return cleaned.withColumn("clean_chars", length("clean_text").cast("long")).drop(
        "clean_text"
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. The 25% marked held_out are excluded from training."""
    docs = read_table(spark, folder, "documents")
    is_held_out = assign_fold("doc_id", 4) == 2
    model = language.fit_language_model(docs.where(~is_held_out))
    predictions = docs.select(
        "doc_id",
        is_held_out.alias("held_out"),
        model.predict(spark, "text").alias("predicted"),
    )
    return predictions.select("doc_id", "held_out", "predicted.*")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(
        embeddings.where(col("vec_id") % QUERY_EVERY == 0), embeddings, k=5
    )


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write all token ids as binary records, read them back, and return each record's offset, length and checksum."""
    output_dir = create_scratch_folder(spark)
    records.write_records(
        read_table(spark, folder, "documents"),
        output_dir,
        resolve_tokenizer_path(RECORD_TOKENIZER),
        END_ID,
    )
    n_tokens = (length("ids") / ID_TYPE.itemsize).cast("long")
    stored_records = records.read_records(spark, output_dir)
    return stored_records.select(
        "doc_id", "start", n_tokens.alias("n_tokens"), crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of good quality. The 20% marked held_out are excluded from training."""
    docs = read_table(spark, folder, "documents")
    is_held_out = assign_fold("doc_id", 5) == 0
    model = quality.fit_quality_model(
        docs, read_table(spark, folder, "labels").where(~is_held_out)
    )
    scored = docs.select(
        "doc_id",
        is_held_out.alias("held_out"),
        model.score(spark, "text").alias("score"),
    )
    return scored.withColumn(
        "predicted", (col("score") >= quality.MIN_SCORE).cast("int")
    )


def toxicity_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's expected severity from 0 to 3. The 20% marked held_out are excluded from training."""
    docs = read_table(spark, folder, "documents")
    is_held_out = assign_fold("doc_id", 5) == 0
    sample = sample_training_data(
        docs, read_table(spark, folder, "labels").where(~is_held_out), "toxic"
    )
    model = toxicity.fit_toxicity_model(toxicity.grade_by_margin(sample))
    predictions = docs.select(
        "doc_id",
        is_held_out.alias("held_out"),
        model.predict(spark, "text").alias("predicted"),
    )
    scored = predictions.select("doc_id", "held_out", "predicted.*").drop("margin")
    return scored.withColumn("toxic", col("p_toxic") >= toxicity.TOXIC_FROM)


def pack(docs: DataFrame) -> DataFrame:
    """Pack documents into 4096-token sequences and return each chunk with its token ids and their checksum."""
    chunks = packing.pack_along_curve(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_ID
    )
    return chunks.select(
        *chunks.columns[:3], crc32("ids").alias("ids_crc32"), *chunks.columns[3:]
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk in the packed sequences."""
    return pack(read_table(spark, folder, "documents")).drop("ids")


def build_standard_mix_plan(doc_sizes: DataFrame) -> DataFrame:
    """Plan a mix with source weights cycling through 5, 2 and 1, a budget of 1.5x all words and at most two copies."""
    return mixing.build_mix_plan(
        doc_sizes,
        mixing.cyclic_weights(doc_sizes, SOURCE_WEIGHTS),
        MIX_SHARE,
        MAX_COPIES,
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document, with its source's size and target."""
    doc_sizes = mixing.sizes(read_table(spark, folder, "documents"))
    return mixing.with_copies(doc_sizes, build_standard_mix_plan(doc_sizes))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicated 35-word passages and return each document's word counts and a digest of its remaining text."""
    deduplicated = substrings.remove_repeated_passages(
        read_table(spark, folder, "documents")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept", 256).alias("kept_sha256")
    )


def _more_repetitive(best: Column, run: Column) -> Column:
    """Return the run with the higher length/period ratio, cross-multiplying to compare exactly. Ties keep ``best``."""
    return when(
        run["length"] * best["period"] > best["length"] * run["period"], run
    ).otherwise(best)


def summarize_periodic_runs(docs: DataFrame) -> DataFrame:
    """Return each document's run count, its most repetitive run, and digests of all runs and of the collapsed text."""
    collapsed = periodic.collapse_periodic_runs(docs)
    collapsed = collapsed.withColumn(
        "best", aggregate("runs", get("runs", 0), _more_repetitive)
    )
    lines = transform(
        "runs",
        lambda run: format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    return collapsed.select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "best.*",
        expr("1000 * best.length div best.period").alias("exponent_milli"),
        sha2(array_join(lines, ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def summarize_prefix_trie(
    turns: DataFrame, conv_ids: DataFrame | None = None
) -> DataFrame:
    """Return the prefix trie nodes keyed by minimum conv_id and depth, counting each byte of text as one token."""
    nodes = prefix_trie.with_ending_digests(
        prefix_trie.build_prefix_trie(turns, conv_ids)
    )
    return nodes.drop("node", "parent").withColumnRenamed("saved_bytes", "saved_tokens")
