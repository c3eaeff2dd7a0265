"""Tests for the corpus queries and pipeline on sample tables with added edge-case texts, and on empty input."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, col, expr
from tokenizers import Tokenizer

import corpus_pipeline
from creditmart.llm import queries, queries_sql
from creditmart.llm.tokenizing import resolve_tokenizer_path
from creditmart.scratch import materialize
from tests.builders import row_multiset
from tests.compare import assert_matches_sql, connect
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
)
from tests.llm.plain import remove_duplicate_substrings

TABLES = ("documents", "labels", "embeddings")
SQL_BY_QUERY = {
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.license_scan: queries_sql.LICENSE_PHRASES,
    queries.line_quality: queries_sql.TEXT_MEASURES,
    queries.source_mix: queries_sql.MIX_TARGETS,
}
QUERIES_WITHOUT_SQL = (
    queries.language_id,
    queries.nearest_embeddings,
    queries.token_records,
    queries.quality_scores,
    queries.toxicity_severity,
    queries.packed_pieces,
    queries.repeated_passages,
    corpus_pipeline.run,
)


@pytest.fixture(scope="module")
def tables(data_dir, tmp_path_factory):
    table_dir = tmp_path_factory.mktemp("corpus")
    for name in TABLES:
        table = pq.read_table(data_dir / "sf0.01" / f"{name}.parquet")
        if name == "documents":
            edge_case_rows = [
                {"doc_id": 10**6 + i, "text": text}
                for i, text in enumerate(EDGE_CASE_TEXTS)
            ]
            table = pa.concat_tables(
                [table, pa.Table.from_pylist(edge_case_rows, table.schema)]
            )
        for column in set(CONFLICTING_COLUMNS) - set(table.column_names):
            table = table.append_column(column, pa.repeat("extra", table.num_rows))
        pq.write_table(table, table_dir / f"{name}.parquet")
    return str(table_dir)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, tables, query):
    connection = connect(tables)
    statement = SQL_BY_QUERY[query]
    assert_matches_sql(
        query(spark, tables).select(connection.sql(statement).columns),
        connection,
        statement,
    )


@pytest.mark.parametrize(
    "query", [*SQL_BY_QUERY, *QUERIES_WITHOUT_SQL], ids=lambda query: query.__name__
)
def test_empty_input_returns_no_rows(spark, data_dir, tmp_path, query):
    for name in TABLES:
        pq.write_table(
            pq.read_table(data_dir / "sf0.001" / f"{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    assert query(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "query, table, predicted, truth, least",
    [
        (queries.language_id, "documents", "lang_pred", "lang", 0.98),
        (queries.quality_scores, "labels", "predicted", "quality", 0.97),
    ],
)
def test_held_out_accuracy(spark, tables, query, table, predicted, truth, least):
    predictions = (
        query(spark, tables)
        .where("held_out")
        .select("doc_id", expr(predicted).alias("guess"))
    )
    joined = predictions.join(queries.read_table(spark, tables, table), "doc_id")
    assert joined.agg(avg((col("guess") == col(truth)).cast("int"))).first()[0] >= least


def test_held_out_toxicity_recall_and_precision(spark, data_dir):
    table_dir = str(data_dir / "sf0.1")
    predictions = (
        queries.toxicity_severity(spark, table_dir)
        .where("held_out")
        .select("doc_id", col("grade") > 0)
    )
    confusion = row_multiset(
        predictions.join(queries.read_table(spark, table_dir, "labels"), "doc_id").drop(
            "doc_id", "quality"
        )
    )
    tp = confusion[True, 1]
    assert (
        tp / (tp + confusion[False, 1]) >= 0.85
        and tp / (tp + confusion[True, 0]) >= 0.95
    )


@pytest.mark.parametrize(
    "query, table, column, forged, fold",
    [
        (queries.language_id, "documents", "lang", "xx", (4, 2)),
        (queries.quality_scores, "labels", "quality", 0, (5, 0)),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, data_dir, tmp_path, query, table, column, forged, fold
):
    for name in TABLES:
        source_table = pq.read_table(data_dir / "sf0.001" / f"{name}.parquet")
        rows = source_table.to_pylist()
        for row in rows if name == table else ():
            row[column] = (
                forged
                if zlib.crc32(str(row["doc_id"]).encode()) % fold[0] == fold[1]
                else row[column]
            )
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema),
            tmp_path / f"{name}.parquet",
        )
    assert row_multiset(query(spark, str(tmp_path))) == row_multiset(
        query(spark, str(data_dir / "sf0.001"))
    )


def read_texts(table_dir):
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{table_dir}/documents.parquet").to_pylist()
    }


def expected_token_ids(table_dir, tokenizer):
    encoder = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer)))
    texts = sorted(read_texts(table_dir).items())
    return {
        doc_id: np.array(
            [*encoder.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        for doc_id, text in texts
    }


def test_token_records_match_full_text_tokenization(spark, tables):
    expected, start = Counter(), 0
    for doc_id, token_ids in expected_token_ids(
        tables, queries.RECORD_TOKENIZER
    ).items():
        expected[doc_id, start, len(token_ids), zlib.crc32(token_ids)] += 1
        start += len(token_ids)
    assert row_multiset(queries.token_records(spark, tables)) == expected


def test_packed_pieces_cover_documents_and_sequences_without_gaps_or_overlap(
    spark, tables
):
    tokens_by_doc = expected_token_ids(tables, queries.PACKING_TOKENIZER)
    pieces = queries.packed_pieces(spark, tables).collect()
    for piece in pieces:
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(token_ids[piece.start :][: piece.length]),
            len(token_ids),
        )
    token_counts = {"doc_id": Counter(), "sequence_id": Counter()}
    for id_col, offset_col in (("doc_id", "start"), ("sequence_id", "offset")):
        for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
            assert piece[offset_col] == token_counts[id_col][piece[id_col]]
            token_counts[id_col][piece[id_col]] += piece.length
    assert token_counts["doc_id"] == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert max(token_counts["sequence_id"].values()) == 4096


def test_nearest_embeddings_approximate_brute_force_cosine_search(spark, tables):
    rows = pq.read_table(f"{tables}/embeddings.parquet").to_pylist()
    unit_vectors = {
        row["vec_id"]: np.array(row["embedding"]) / np.linalg.norm(row["embedding"])
        for row in rows
    }
    actual = sorted(queries.nearest_embeddings(spark, tables).collect())
    hits = []
    assert [row[:2] for row in actual] == [
        (key, rank)
        for key in sorted(unit_vectors)
        if key % 50 == 0
        for rank in range(1, 6)
    ]
    for query_id, rank, vec_id, score in actual:
        assert score == pytest.approx(
            unit_vectors[query_id] @ unit_vectors[vec_id], abs=1e-12
        )
        hits.append(
            vec_id
            == sorted(
                unit_vectors,
                key=lambda key: -unit_vectors[key] @ unit_vectors[query_id],
            )[rank]
        )
    assert np.mean(hits) >= 0.9


def test_repeated_passages_match_reference(spark, tables):
    texts = read_texts(tables)
    assert row_multiset(queries.repeated_passages(spark, tables)) == {
        (doc_id, *counts, hashlib.sha256(deduplicated_text.encode()).hexdigest()): 1
        for doc_id, (*counts, deduplicated_text) in zip(
            texts, remove_duplicate_substrings(list(texts.values()), 35)
        )
    }


@pytest.mark.parametrize(
    "stage",
    [stage for _, stage in corpus_pipeline.STAGES],
    ids=lambda stage: stage.__name__,
)
def test_stage_handles_null_ids_duplicate_rows_and_conflicting_columns(
    spark, tables, stage
):
    rows = [
        (doc_id, text, "aa" if doc_id else None, None)
        for doc_id, text in make_edge_case_rows()
    ]
    docs = documents(
        spark, rows, "doc_id long, text string, lang string, source string"
    )
    result = stage(spark, docs, tables)
    if stage is corpus_pipeline.pack_sequences:
        assert result.where("start = 0").count() == len(rows)
    else:
        assert result.dtypes == docs.dtypes and set() < set(result.collect()) <= set(
            docs.collect()
        )


def test_pipeline_applies_each_stage_to_previous_stage_output(spark, tables):
    docs = queries.read_table(spark, tables, "documents")
    ids_by_stage = [Counter(row.doc_id for row in docs.select("doc_id").collect())]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_output, _ = materialize(stage(spark, docs, tables))
        assert (
            stage_output.dtypes == docs.dtypes and stage_output.subtract(docs).isEmpty()
        )
        docs = stage_output
        ids_by_stage.append(
            Counter(row.doc_id for row in docs.select("doc_id").collect())
        )
    raw, quality_filtered, language_filtered, deduplicated, mixed = ids_by_stage

    labels = dict(
        queries.read_table(spark, tables, "labels")
        .select("doc_id", "quality")
        .collect()
    )
    assert sum(
        (doc_id in language_filtered) == bool(label) for doc_id, label in labels.items()
    ) >= 0.99 * len(labels)
    assert (
        len(raw)
        > len(quality_filtered)
        >= len(language_filtered)
        > len(deduplicated)
        >= len(mixed)
    )
    assert not {10**6, 10**6 + 1, 10**6 + 5} & language_filtered.keys()
    assert set(mixed.values()) == {1, 2}
    assert (
        Counter(
            row.doc_id
            for row in corpus_pipeline.run(spark, tables).where("start = 0").collect()
        )
        == mixed
    )
