"""Tests for reading on-disk folders, snapshots and CSV files. The malformed files are synthetic."""

import csv
import io
import json

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from jamflow.plans.audits.files import audit_file_status
from jamflow.plans.cleaning.pruning import prune_files
from jamflow.plans.lifetimes.from_files import build_lifetimes
from jamflow.schemas import build_jam_schema
from jamflow.scratch import materialize
from jamflow.session import using_settings
from jamflow.sources.csv_files import (
    collect_csv_header_names,
    csv_records,
    describe_csv_files,
    read_csv,
    read_csv_columns,
)
from jamflow.sources.files import (
    scan_folder,
    scan_globs,
    scan_year_folder,
    skip_small_files,
    stream_folder,
)
from jamflow.sources.snapshots import (
    explode_sightings,
    read_json_documents,
    read_json_lines,
    make_typed_parser,
)
from tests.compare import collect_sorted_rows
from tests.tables import START, make_file_table, make_df, snapshot_text, write_files

SINGLE_JAM_SNAPSHOT = snapshot_text(START, {"uuid": "a"})


def collect_file_paths(files_df):
    return sorted(row[0] for row in files_df.select("file_path").collect())


def test_year_scan_includes_only_json_files_in_month_folders(spark, tmp_path):
    included = [
        "2024/01/c000_08:54:59+0000 (1) 100%é.json",
        "2024/01/same.json",
        "2024/02/same.json",
    ]
    excluded = [
        "2024/high.json",
        "2024/01/deep/a.json",
        "2024/01/a.JSON",
        "2024/01/a.json.tmp",
    ]
    write_files(tmp_path, dict.fromkeys(included + excluded, SINGLE_JAM_SNAPSHOT))
    files_df = scan_year_folder(spark, f"{tmp_path}/2024/")
    assert collect_sorted_rows(files_df.drop("modified_at")) == [
        (path, len(SINGLE_JAM_SNAPSHOT), SINGLE_JAM_SNAPSHOT) for path in included
    ]


def test_glob_scan_allows_overlapping_and_unmatched_patterns(spark, tmp_path):
    expected = ["y/01/a:b.json", "y/02/b.json", "z.json"]
    write_files(tmp_path, dict.fromkeys([*expected, "y/02/c.txt"], SINGLE_JAM_SNAPSHOT))
    patterns = ["y/*/*.json", "y/01/*", "y/02/b.json", "gone/*.json", "z.json"]
    files_df = scan_globs(spark, [f"{tmp_path}/{pattern}" for pattern in patterns])
    assert collect_file_paths(files_df) == [f"{tmp_path}/{path}" for path in expected]


@pytest.mark.parametrize("pattern", ["gone/*.json", "*.xml"])
def test_glob_scan_raises_when_no_files_match(spark, tmp_path, pattern):
    write_files(tmp_path, {"a.json": SINGLE_JAM_SNAPSHOT})
    with pytest.raises(FileNotFoundError, match="No file matches"):
        scan_globs(spark, [f"{tmp_path}/{pattern}"])


def test_minimum_file_size_is_50_bytes_inclusive(spark, tmp_path):
    write_files(tmp_path, {"y/0": "", "y/49": "x" * 49, "y/50": "é" * 25})
    files_df = scan_folder(spark, f"{tmp_path}/y")
    sizes = dict(files_df.select("file_path", "size_bytes").collect())
    assert sizes == {"y/0": 0, "y/49": 49, "y/50": 50}
    assert collect_file_paths(skip_small_files(files_df)) == ["y/50"]


def test_hidden_files_are_read_in_batch_and_log_warning_in_streaming(
    spark, tmp_path, caplog
):
    included = [
        "2024/01/.b.json",
        "2024/01/_c0a 08:00.json",
        "2024/01/a.json",
        "2024/_02/c.json",
    ]
    excluded = ["2024/_SUCCESS", "2024/01/.a.json.crc", "2024/_temporary/d.json"]
    write_files(
        tmp_path / "my é", dict.fromkeys(included + excluded, SINGLE_JAM_SNAPSHOT)
    )
    year_dir = f"{tmp_path}/my é/2024"
    files_df = (
        scan_year_folder(spark, year_dir)
        .filter("modified_at IS NOT NULL")
        .drop("modified_at")
    )
    assert collect_sorted_rows(files_df) == [
        (path, len(SINGLE_JAM_SNAPSHOT), SINGLE_JAM_SNAPSHOT) for path in included
    ]
    assert (
        collect_file_paths(audit_file_status(scan_folder(spark, year_dir))) == included
    )
    assert collect_file_paths(scan_globs(spark, [f"{year_dir}/01/_*"])) == [
        f"{tmp_path}/my é/{included[1]}"
    ]
    stream_folder(spark, year_dir)
    assert f"A stream does not read {year_dir}/_02/c.json" in caplog.text


@pytest.mark.parametrize("key", ["city", "blockDescription"])
def test_reads_value_with_21_million_characters(spark, key):
    text = snapshot_text(START, {"uuid": "a", key: "x" * 21_000_000}, {"uuid": "b"})
    files_df = materialize(make_file_table(spark, {"2024/01/long.json": text}), "long")
    expected_length = 21_000_000 if key == "city" else None
    city_lengths_df = build_lifetimes(files_df).selectExpr("uuid", "length(city)")
    assert collect_sorted_rows(city_lengths_df) == [("a", expected_length), ("b", None)]
    pruned_df = prune_files(files_df).selectExpr(
        "status", "jam_count", "length(snapshot_json) > 1e6"
    )
    assert collect_sorted_rows(pruned_df) == [("ok", 2, bool(expected_length))]
    assert "corrupt" not in tuple(audit_file_status(files_df).first())


def test_snapshot_exceeding_variant_size_limit_fails_job(spark, monkeypatch):
    null_variant = lit(None).cast("variant")
    monkeypatch.setattr(
        "jamflow.sources.snapshots.parse_object", lambda text: null_variant
    )
    with pytest.raises(Exception, match="too large to read in huge.json"):
        read_json_documents(
            make_file_table(spark, {"huge.json": SINGLE_JAM_SNAPSHOT})
        ).collect()


def test_duplicate_json_keys_parse_without_extra_session_config(spark):
    text = SINGLE_JAM_SNAPSHOT.replace(
        '"uuid": "a"', '"uuid": "a", "level": 1, "level": 2'
    )
    files_df = make_file_table(spark.newSession(), {"2024/01/twice.json": text})
    assert (
        json.loads(prune_files(files_df).first()["snapshot_json"])["jams"][0]["level"]
        == 2
    )
    assert build_lifetimes(files_df).first()["level"] == 2


def test_document_and_line_readers_assign_file_level_status(spark):
    files_df = make_file_table(
        spark,
        {
            "cut": f"{SINGLE_JAM_SNAPSHOT}\n\n{SINGLE_JAM_SNAPSHOT[:60]}",
            "lines": f"{SINGLE_JAM_SNAPSHOT}\r\n \r\n{SINGLE_JAM_SNAPSHOT}\r\n",
            "pretty": json.dumps(json.loads(SINGLE_JAM_SNAPSHOT), indent=2),
            "tiny": "{}",
        },
    )
    statuses = [
        row[1]
        for row in collect_sorted_rows(
            read_json_documents(files_df).select("file_path", "status")
        )
    ]
    assert statuses == ["corrupt", "corrupt", "ok", "too_small"]
    parsed_df = read_json_lines(files_df)
    lines_df = parsed_df.select(
        "file_path", "status", "first_bad_line", "lines.line_number"
    )
    assert collect_sorted_rows(lines_df) == [
        ("cut", "corrupt", 3, None),
        ("lines", "ok", None, [1, 3]),
        ("pretty", "corrupt", 1, None),
        ("tiny", "too_small", None, None),
    ]


def test_type_mismatch_does_not_mark_file_corrupt(spark):
    jams = [
        {"uuid": 12, "level": "high"},
        7,
        None,
        {"uuid": "b", "level": 2, "Level": 5},
    ]
    files_df = make_file_table(spark, {"odd.json": snapshot_text(START, *jams)})
    jam_schema = build_jam_schema(["uuid", "level"])
    sightings_df = explode_sightings(
        read_json_lines(files_df, make_typed_parser(jam_schema))
    ).filter("jam IS NOT NULL")
    expected = [(0, START, "12", None), (3, START, "b", 2)]
    assert (
        collect_sorted_rows(sightings_df.select("pos", "tiempo", "jam.*")) == expected
    )
    with pytest.raises(Exception, match="wrong type in odd.json"):
        read_json_lines(files_df, make_typed_parser(jam_schema, strict=True)).collect()


CELLS = st.text(alphabet='a,"\\\r\n #é\t', max_size=6)


@given(
    st.lists(
        st.lists(st.tuples(CELLS, CELLS, CELLS), max_size=6), min_size=5, max_size=9
    )
)
def test_csv_records_parses_stdlib_csv_writer_output(spark, tables):
    files = []
    expected = []
    column_mapping = {"a": "a", "A": "a_2", "b": "b", 'c,"': "c", "d": "d"}
    for file_index, rows in enumerate(tables):
        header = [("a", "b", 'c,"'), ("b", "A", "a")][file_index % 2]
        buffer = io.StringIO()
        csv.writer(buffer).writerows([header, *rows])
        files.append({"file_name": str(file_index), "file_text": buffer.getvalue()})
        for pos, row in enumerate(rows):
            record = dict(zip(header, row, strict=True))
            expected.append((str(file_index), pos, *map(record.get, column_mapping)))
    files_df = make_df(spark, "snapshot_csvs", files)
    assert (
        csv_records(files_df, column_mapping).orderBy("file_name", "pos").collect()
        == expected
    )
    assert collect_csv_header_names(describe_csv_files(files_df)) == [
        "A",
        "a",
        "b",
        'c,"',
    ]


def test_large_csv_fields_are_not_truncated(spark):
    large_value = 'a"\n,' * 200_000
    text = 'a,b\n"' + large_value.replace('"', '""') + '",' + "x" * 1_000_000
    files_df = make_df(spark, "snapshot_csvs", [{"file_name": "f", "file_text": text}])
    assert csv_records(files_df, {"a": "a", "b": "b"}).collect() == [
        ("f", 0, large_value, "x" * 1_000_000)
    ]


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    write_files(tmp_path, {"t.csv": "roadType,other,uuid\n3.0,x,007\nroad,y,b\n"})
    schema = StructType.fromDDL("uuid string, roadtype double")
    df = read_csv_columns(spark, f"{tmp_path}/t.csv", schema)
    assert collect_sorted_rows(df) == [("007", 3.0), ("b", None)]
    with pytest.raises(ValueError, match="no column named speed"):
        read_csv_columns(spark, f"{tmp_path}/t.csv", StructType.fromDDL("speed double"))


def test_csv_types_are_inferred_without_a_schema(spark, tmp_path):
    write_files(tmp_path, {"t.csv": 'city,level,speed\n"a ""b""",3,1.5\n,,2\n'})
    df = read_csv(spark, f"{tmp_path}/t.csv")
    assert df.dtypes == [("city", "string"), ("level", "int"), ("speed", "double")]
    assert collect_sorted_rows(df) == [('a "b"', 3, 1.5), (None, None, 2.0)]


def test_csv_files_with_different_headers_align_by_name(spark, tmp_path):
    write_files(tmp_path, {"1 [x].csv": "a,b\n1,2\n", "2.csv": 'c,b,a\n"x\ny",4,3\n'})
    df = read_csv(spark, str(tmp_path))
    assert collect_sorted_rows(df.select("a", "b", "c")) == [
        (1, 2, None),
        (3, 4, "x\ny"),
    ]


def test_large_csv_file_is_split_into_multiple_partitions(spark, tmp_path):
    write_files(tmp_path, {"t.csv": "a,b\n" + '1,"x,y"\n' * 1_000})
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        df = read_csv(spark, str(tmp_path))
        assert (
            df.rdd.getNumPartitions() > 3
            and collect_sorted_rows(df) == [(1, "x,y")] * 1_000
        )
