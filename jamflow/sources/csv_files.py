"""CSV readers that resolve columns by header name.

:func:`read_csv` and :func:`read_csv_columns` handle files of any size with a few distinct headers.
:func:`csv_records` handles small files that may each have a different header.
"""

import re
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    col,
    concat,
    explode,
    expr,
    get,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    regexp_extract_all,
    replace,
    size,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.types import StructType

from jamflow.functions.columns import named
from jamflow.functions.values import text_or_null
from jamflow.operators.columns import (
    MAX_COLUMNS,
    collect_column_names,
    union_by_name,
    with_column_evaluated_once,
)
from jamflow.scratch import cached

# Standard CSV: quotes are doubled, backslashes are literal and surrounding whitespace is preserved.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# A non-empty nullValue stops Spark from reading quoted empty cells as null.
_NULL_SENTINEL = "\x00null\x00"

# A record ends at the next unquoted line break; a cell ends at the next unquoted comma.
_RECORD_PATTERN = r'(?:(?<![^,"\r\n])"[^"]*+"|[^"\r\n]++|")++'
_CELL_PATTERN = r'((?:"[^"]*+")++|[^,]*+),'


def read_csv(
    spark: SparkSession, path: str | list[str], infer_types: bool = True
) -> DataFrame:
    """Read CSV files and union them by column name, filling missing columns with null.

    A first pass detects each file's header and whether it has multiline cells. Files that match
    on both are read together, and those without multiline cells can be split across tasks.
    """
    lines = spark.read.text(path).select(
        col("_metadata.file_path").alias("uri"),
        struct("_metadata.file_block_start", monotonically_increasing_id()).alias(
            "place"
        ),
        (regexp_count("value", lit('"')) % 2 == 1).alias("open_quote"),
        "value",
    )
    files = lines.groupBy("uri").agg(
        min_by("value", "place").alias("header"),
        bool_or("open_quote").alias("multiline"),
    )
    with cached(files):
        layouts = sorted(files.select("header", "multiline").distinct().collect())
        dfs = []
        for header, multiline in layouts or [("", False)]:
            paths = path
            if len(layouts) > 1:
                matching_files = files.filter(
                    (col("header") == header) & (col("multiline") == multiline)
                )
                paths = [
                    _escape_glob_path(uri)
                    for (uri,) in matching_files.select("uri").toLocalIterator()
                ]
            dfs.append(
                _build_csv_reader(spark, multiline=multiline).csv(
                    paths, inferSchema=infer_types
                )
            )
    return union_by_name(*dfs)


def read_written_csv(
    spark: SparkSession, path: str, schema: StructType, empty_is_null: bool = False
) -> DataFrame:
    """Read CSV part files with a known ``schema``, failing if their columns do not match.

    Quoted empty cells are read as empty strings unless ``empty_is_null`` is set.
    """
    return _build_csv_reader(spark, empty_is_null=empty_is_null).csv(
        path, schema=schema
    )


def read_csv_columns(spark: SparkSession, path: str, columns: StructType) -> DataFrame:
    """Select ``columns`` case-insensitively from :func:`read_csv`. Failed casts become null."""
    df = read_csv(spark, path, infer_types=False)
    column_lookup = {name.lower(): name for name in df.columns}
    if missing_columns := [
        name for name in columns.names if name.lower() not in column_lookup
    ]:
        raise ValueError(f"{path} has no column named {', '.join(missing_columns)}")
    return df.select(
        [
            named(column_lookup[f.name.lower()]).try_cast(f.dataType).alias(f.name)
            for f in columns
        ]
    )


def csv_records(
    files: DataFrame, columns: Mapping[str, str], markers: Sequence[str] = ()
) -> DataFrame:
    """Explode each ``file_text`` into CSV records, preserving file order and the other columns.

    Adds ``pos``, the record's index in its file, and a string column for each entry in
    ``columns``, which maps header names to output names. A cell is null if its file lacks that
    column or its value is one of the null ``markers``. Spark's CSV source aligns columns by
    position; this aligns them by name in a single pass, for any mix of headers.
    """

    def find_header_index(name: Column) -> Column:
        return array_position("header", name).cast("int") - 1

    passthrough_columns = [name for name in files.columns if name != "file_text"]
    files = with_column_evaluated_once(
        files, "records", regexp_extract_all("file_text", lit(_RECORD_PATTERN), 0)
    )
    files = with_column_evaluated_once(
        files, "header", _parse_header(get("records", 0))
    )
    files = with_column_evaluated_once(
        files, "places", transform(lit(list(columns)), find_header_index)
    )
    data_records = posexplode(F.slice("records", 2, size("records"))).alias(
        "pos", "record"
    )
    records = with_column_evaluated_once(
        files.select(*passthrough_columns, "places", data_records),
        "raw",
        _split_cells(col("record")),
    )
    unquoted_cells = transform("places", lambda index: _unquote(get("raw", index)))
    cells = transform(unquoted_cells, lambda text: text_or_null(text, markers))
    output_columns = (
        get("cells", index).alias(name) for index, name in enumerate(columns.values())
    )
    return with_column_evaluated_once(records, "cells", cells).select(
        *passthrough_columns, "pos", *output_columns
    )


def describe_csv_files(files: DataFrame) -> DataFrame:
    """Replace ``file_text`` with ``header`` (column names) and ``records`` (record count)."""
    split_df = with_column_evaluated_once(
        files, "records", regexp_extract_all("file_text", lit(_RECORD_PATTERN), 0)
    )
    header = _parse_header(get("records", 0))
    record_count = expr("greatest(size(records) - 1, 0)")
    return split_df.drop("file_text").withColumns(
        {"header": header, "records": record_count}
    )


def collect_csv_header_names(
    file_summaries: DataFrame, max_columns: int = MAX_COLUMNS
) -> list[str]:
    """Return the sorted, distinct header names from :func:`describe_csv_files` output."""
    return collect_column_names(file_summaries.select(explode("header")), max_columns)


def _escape_glob_path(uri: str) -> str:
    """Decode a file URI and escape its glob metacharacters."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(uri))


def _parse_header(record: Column) -> Column:
    return transform(_split_cells(record), _unquote)


def _split_cells(record: Column) -> Column:
    return regexp_extract_all(concat(record, lit(",")), lit(_CELL_PATTERN))


def _unquote(cell: Column) -> Column:
    unquoted = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
    return when(cell.startswith('"'), unquoted).otherwise(cell)


def _build_csv_reader(
    spark: SparkSession, empty_is_null: bool = False, multiline: bool = True
) -> DataFrameReader:
    return spark.read.options(
        **CSV_DIALECT,
        mode="FAILFAST",
        enforceSchema=False,
        multiLine=multiline,
        nullValue="" if empty_is_null else _NULL_SENTINEL,
    )
