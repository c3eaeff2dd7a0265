"""Tests for CSV I/O, export folders and delivered files. All data is synthetic, and some is deliberately malformed."""

import csv
import io

import pytest
from hypothesis import given
from hypothesis import strategies as st

from creditmart import schemas
from creditmart.operators import deliveries, joins
from creditmart.operators.columns import MissingColumnsError
from creditmart.operators.deliveries import map_records_to_columns, parse_source_files
from creditmart.plans import bronze
from creditmart.reports.deliveries import header_check, inferred_types, table_inventory
from creditmart.session import create_local_df
from creditmart.sources.csv import read_csv, write_csv
from creditmart.sources.exports import ExportFolder, read_appended, read_delivered_files
from tests.builders import (
    attribute,
    row_multiset,
    get_parquet_mtimes,
    get_physical_plan,
    split_into,
    write_csv_file,
)
from tests.odd_exports import FILES

EDGE_CASE_VALUES = (
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    '\\"',
    " outer ",
    "007",
    "#note",
    "é\U0001f600",
    "null",
    None,
)
LINE_BREAKS = ("two\nlines", "two\r\nlines", "two\rlines", "\n")


def make_source_files(spark, files):
    return parse_source_files(
        create_local_df(spark, files.items(), "file_path string, file_text string")
    )


@pytest.mark.parametrize(
    "texts, multi_line",
    [
        (EDGE_CASE_VALUES, False),
        (EDGE_CASE_VALUES, True),
        (EDGE_CASE_VALUES + LINE_BREAKS, True),
    ],
)
def test_csv_round_trip_preserves_values(spark, tmp_path, texts, multi_line):
    df = create_local_df(
        spark,
        ((first, second) for first in texts for second in texts),
        "first string, second string",
    )
    write_csv(df.coalesce(1), str(tmp_path / "t.csv"))
    assert row_multiset(
        read_csv(spark, str(tmp_path / "t.csv"), multi_line=multi_line)
    ) == row_multiset(df)


@pytest.mark.parametrize("multi_line", [False, True])
@pytest.mark.parametrize(
    "content",
    [
        b"a,b\r\n1,x\n2,y\n3,\r\n",
        b'a,b\n1,x\r\n\r\n2,"y"\r\n3,""\r\n',
        b'"a","b"\r\n1,x\r\n\n2,y\r\n3',
    ],
)
def test_read_csv_handles_mixed_line_endings(any_splits, tmp_path, content, multi_line):
    (tmp_path / "t.csv").write_bytes(content)
    df = read_csv(any_splits, str(tmp_path / "t.csv"), multi_line=multi_line)
    assert df.columns == ["a", "b"] and row_multiset(df) == {
        ("1", "x"): 1,
        ("2", "y"): 1,
        ("3", None): 1,
    }


@pytest.mark.parametrize("multi_line", [False, True])
def test_read_csv_handles_crlf_in_part_files(spark, tmp_path, multi_line):
    for part_id in "12":
        (tmp_path / f"{part_id}.csv").write_bytes(f"a,B\r\n{part_id},x\r\n".encode())
    assert row_multiset(
        read_csv(spark, str(tmp_path), multi_line=multi_line).select("b", "a")
    ) == {("x", "1"): 1, ("x", "2"): 1}


def test_read_csv_skips_space_only_lines_at_any_split_size(any_splits, tmp_path):
    (tmp_path / "t.csv").write_bytes(b"a,b\n   \n ,x\n")
    assert row_multiset(read_csv(any_splits, str(tmp_path / "t.csv"))) == {
        (" ", "x"): 1
    }


def test_embedded_newline_requires_multi_line_at_any_split_size(any_splits, tmp_path):
    (tmp_path / "t.csv").write_bytes(b'a,b,c\n5" x,"p\nq",6" y\n')
    with pytest.raises(Exception, match="leaves a quote open"):
        read_csv(any_splits, str(tmp_path / "t.csv")).select("a").collect()
    assert row_multiset(
        read_csv(any_splits, str(tmp_path / "t.csv"), multi_line=True)
    ) == {('5" x', "p\nq", '6" y'): 1}


def test_read_csv_splits_large_file_into_multiple_partitions(spark, tmp_path):
    write_csv_file(
        tmp_path / "t.csv", [{"id": i, "note": 'a,"b"'} for i in range(5000)]
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", 10_000)
    try:
        df = read_csv(spark, str(tmp_path / "t.csv"))
        assert df.rdd.getNumPartitions() > 4
        assert row_multiset(df) == {(str(i), 'a,"b"'): 1 for i in range(5000)}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_read_appended_preserves_all_records(any_splits, tmp_path):
    (tmp_path / "1.csv").write_bytes(
        b'\nB,a\r\n1, x\nb,A\n\r\n"2,""",y\rz\r\nB,a\r\n3\n4,5,6\n1, x'
    )
    (tmp_path / "2.csv").write_bytes(b"a,other\nB,a\n")
    assert row_multiset(read_appended(any_splits, str(tmp_path), ["a", "b"])) == {
        (" x", "1", False): 2,
        ("y\rz", '2,"', False): 1,
        (None, "3", True): 1,
        ("5", "4", True): 1,
        ("B", None, False): 1,
    }


def test_read_csv_infers_types_only_when_enabled(spark, tmp_path):
    write_csv_file(
        tmp_path / "t.csv", [{"ID": "007", "Day": "2024-01-01", "Rate": "1.5"}]
    )
    assert read_csv(spark, str(tmp_path / "t.csv")).first().id == "007"
    inferred_df = read_csv(spark, str(tmp_path / "t.csv"), infer_types=True)
    assert inferred_df.dtypes == [("id", "int"), ("day", "date"), ("rate", "double")]


def test_read_csv_handles_bom_and_unnamed_column(spark, tmp_path):
    (tmp_path / "t.csv").write_text(
        "\ufeffID,,Note\r\n1,2,x\r\n", encoding="utf-8", newline=""
    )
    assert read_csv(spark, str(tmp_path / "t.csv")).first().asDict() == {
        "id": "1",
        "_c1": "2",
        "note": "x",
    }


def test_write_csv_replaces_output_only_in_overwrite_mode(spark, tmp_path):
    path = str(tmp_path / "t.csv")
    write_csv(spark.range(3), path)
    with pytest.raises(Exception, match="already exists"):
        write_csv(spark.range(1), path)
    write_csv(spark.range(2), path, mode="overwrite")
    assert read_csv(spark, path).count() == 2


def test_read_csv_rejects_part_files_with_mismatched_headers(spark, tmp_path):
    write_csv_file(tmp_path / "t.csv" / "1.csv", [{"a": "1", "b": "2"}])
    write_csv_file(tmp_path / "t.csv" / "2.csv", [{"b": "2", "a": "1"}])
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path / "t.csv")).collect()


def test_exports_are_discovered_by_file_stem_and_mapped_by_column_name(spark, tmp_path):
    row = attribute()
    write_csv_file(
        tmp_path / f"{schemas.ATTRIBUTES}.csv",
        [{name.title(): row[name] for name in reversed(row)}],
    )
    for name in (
        "rates[1].csv",
        "skipped.csv",
        "upper.CSV",
        "old.csv.bak",
        "sub/deep.csv",
        "_hidden.csv",
    ):
        write_csv_file(tmp_path / name, [{"x": "1"}])
    (tmp_path / "void.csv").touch()
    exports = ExportFolder(spark, str(tmp_path))

    tables = bronze.read_feature_exports(exports, exclude=["skipped"])
    assert list(tables) == [schemas.ATTRIBUTES, "rates[1]"]
    assert tables[schemas.ATTRIBUTES].rows().first().asDict() == row
    assert tables["rates[1]"].rows().count() == 1
    with pytest.raises(MissingColumnsError):
        exports.read("skipped", like=schemas.ATTRIBUTES)


def test_export_is_repartitioned_only_when_underpartitioned(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    hashes_df = spark.range(40_000).selectExpr("sha2(cast(id as string), 256) as text")
    hashes_df.coalesce(1).write.parquet(str(tmp_path / "single.parquet"))
    hashes_df.repartition(parallelism).write.parquet(str(tmp_path / "parts.parquet"))
    exports = ExportFolder(spark, str(tmp_path), "parquet")
    assert ("Exchange" in get_physical_plan(exports.read("single"))) == (
        parallelism > 2
    )
    assert "Exchange" not in get_physical_plan(exports.read("parts"))


def test_delivered_records_are_mapped_using_their_file_header(spark):
    attribute_files = {
        path: text for path, text in FILES.items() if "features_attributes" in path
    }
    records_df = map_records_to_columns(
        make_source_files(spark, attribute_files), ["customer_id", "name", "age", "ssn"]
    ).drop("file_path")
    assert row_multiset(records_df) == {
        ("C1", 'a,"b"', "1", None, False): 1,
        (None, None, None, None, False): 1,
        (None, None, "3", None, True): 1,
        ("C2", "n", "4", None, True): 1,
        (None, None, " ", None, True): 1,
    }


@given(
    st.lists(
        st.lists(st.text('a ,"\\é', max_size=5), min_size=3, max_size=3), min_size=20
    ),
    st.booleans(),
)
def test_parsed_fields_match_written_values(spark, records, quote_all):
    buffer = io.StringIO()
    csv.writer(
        buffer, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    ).writerows([["X", "Y", "Z"], *records])
    parsed_df = map_records_to_columns(
        make_source_files(spark, {"d/t.csv": buffer.getvalue()}), ["x", "y", "z"]
    ).drop("file_path")
    assert list(map(tuple, parsed_df.collect())) == [
        (*(field or None for field in record), False) for record in records
    ]


def test_long_quoted_field_is_not_truncated(spark):
    field = 'a,"' * 100_000
    parsed_df = map_records_to_columns(
        make_source_files(
            spark, {"d/t.csv": 'x,y\n"' + field.replace('"', '""') + '",1'}
        ),
        ["x", "y"],
    )
    assert tuple(parsed_df.first()) == ("d/t.csv", field, "1", False)


def test_infers_narrowest_type_that_fits_all_values(spark):
    types_df = inferred_types(
        make_source_files(spark, {"odd/types.csv": FILES["odd/types.csv"]})
    )
    assert {
        row.column_name: (row.inferred_type, row.value_count)
        for row in types_df.collect()
    } == {
        "a": ("int", 2),
        "b": ("bigint", 2),
        "c": ("double", 2),
        "d": ("date", 1),
        "e": ("string", 2),
        "f": ("string", 0),
        "g": ("double", 2),
        "É": ("string", 2),
    }


def test_files_in_nested_directories_are_ingested_by_table_name(spark, mart, tmp_path):
    landing_dir = tmp_path / "in box"
    write_csv_file(landing_dir / "north" / "targets.csv", [{"Desk": "1", "Goal": "5"}])
    write_csv_file(landing_dir / "south" / "targets.csv", [{"goal": "7", "note": "x"}])
    write_csv_file(landing_dir / "south" / "old" / "targets.csv", [{"goal": "9"}])
    files_df = read_delivered_files(spark, str(landing_dir))
    paths = {row.file_path for row in files_df.collect()}
    assert paths == {"north/targets.csv", "south/targets.csv", "south/old/targets.csv"}

    bronze.land_deliveries(mart, parse_source_files(files_df))
    assert mart.delivered_records.read().count() == 2
    assert row_multiset(
        bronze.read_delivered_table(mart, "targets", ["desk", "goal"])
    ) == {("1", "5"): 1, (None, "7"): 1}


@pytest.mark.parametrize("split_bytes", [2**27, 40])
def test_chunked_read_matches_whole_file_read(
    spark, tmp_path, monkeypatch, split_bytes
):
    monkeypatch.setattr(deliveries, "LINES_PER_PIECE", 3)
    records = "".join(f"C{i},{i}{',' * (i % 7 == 0)}\r\n" for i in range(50))
    files = {path: text for path, text in FILES.items() if text} | {
        "a+b%20c/features_attributes.csv": "\n" * 90 + "Customer_ID,age\n" + records,
        "only/header.csv": "\nx,y\n" + "\n" * 60,
        "only/blanks.csv": "\r\n" * 40,
    }
    for path, text in files.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(text.encode())
    with split_into(spark, split_bytes):
        chunks_df = parse_source_files(read_delivered_files(spark, str(tmp_path)))
    whole_files_df = make_source_files(
        spark, {path: text for path, text in files.items() if "/." not in path}
    )

    def get_numbered_records(sources_df):
        return deliveries.split_records(sources_df, "file_path", mark_empty=True).drop(
            "fields"
        )

    assert chunks_df.where("size(records) > 3").isEmpty()
    for report in (get_numbered_records, table_inventory, header_check, inferred_types):
        assert row_multiset(report(chunks_df)) == row_multiset(report(whole_files_df))


def test_read_appended_shuffles_only_when_headers_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "1.csv").write_bytes(b"a,b\n1,x\n")
    plan = get_physical_plan(read_appended(spark, str(tmp_path), ["a"]))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    df = read_appended(spark, str(tmp_path), ["a"])
    assert (
        "Broadcast" not in get_physical_plan(df)
        and "part#" in get_physical_plan(df).split("hashpartitioning")[1][:50]
    )
    assert row_multiset(df) == {("1", False): 1}


def test_empty_delivery_overwrites_existing_table(spark, mart):
    bronze.land_deliveries(
        mart,
        make_source_files(
            spark, {"d/a.csv": "x\n1", "d/b.csv": "x\n2", "d/c.csv": "x\n3"}
        ),
    )
    bronze.land_deliveries(
        mart,
        make_source_files(spark, {"e/a.csv": "x\n", "e/b.csv": "", "e/new.csv": "x"}),
    )
    assert [
        bronze.read_delivered_table(mart, name, ["x"]).count()
        for name in ("a", "b", "c", "new")
    ] == [0, 0, 1, 0]
    assert (
        len({file.parent for file in get_parquet_mtimes(mart.delivered_records.path)})
        == 4
    )


def test_table_name_cannot_cause_path_traversal(spark, mart, tmp_path):
    bronze.land_deliveries(mart, make_source_files(spark, {"d/...csv": "x\n1"}))
    assert [file.parent.name for file in (tmp_path / "mart").rglob("*.parquet")] == [
        "table_name=.."
    ]
    with pytest.raises(ValueError):
        mart.features("bronze", "..")
