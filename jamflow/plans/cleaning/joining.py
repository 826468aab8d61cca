"""Concatenate per-snapshot CSV files with differing headers into one ordered table."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit, when
from pyspark.sql.types import NumericType

from jamflow.functions.columns import named
from jamflow.functions.values import parse_number
from jamflow.operators.columns import MAX_COLUMNS, make_unique_column_names
from jamflow.operators.ordering import unnest_in_order
from jamflow.plans import sql
from jamflow.schemas import CSV_MISSING_MARKERS, JAM_TYPES, order_jam_keys
from jamflow.scratch import cached, new_scratch_path
from jamflow.sinks.folders import write_indexed_csv
from jamflow.sources.csv_files import (
    collect_csv_header_names,
    csv_records,
    describe_csv_files,
)
from jamflow.sources.tables import load_table

_METADATA_COLUMNS = ("row_index", "file_name", "pos")


def concat_csv_files(
    files: DataFrame, output: str, max_columns: int = MAX_COLUMNS
) -> tuple[DataFrame, dict[str, str]]:
    """Union ``files`` (``file_name``, ``file_text``) by column name and write one CSV table.

    The table has ``row_index`` and a string column for every name found in any header; exceeding
    ``max_columns`` is an error. Missing-value markers become null, except ``NONE``, which is left
    to the cleaning job. Returns the table, including each row's ``file_name``, and a mapping from
    header name to column name.
    """
    files = files.select("file_name", "file_text")
    with cached(describe_csv_files(files)) as metadata_df:
        header_names = order_jam_keys(
            collect_csv_header_names(metadata_df, max_columns)
        )
        column_mapping = make_unique_column_names(
            header_names, reserved=_METADATA_COLUMNS
        )
        parse_records = partial(
            csv_records, columns=column_mapping, markers=CSV_MISSING_MARKERS
        )
        record_counts_df = metadata_df.selectExpr("file_name", "records AS n")
        combined_df = unnest_in_order(
            files, parse_records, record_counts_df, ["file_name"]
        )
    write_indexed_csv(combined_df, output, list(column_mapping.values()))
    return combined_df, column_mapping


def concat_snapshot_csvs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the staged CSV files into one ordered table and cast the known columns."""
    files = load_table(spark, data_dir, "snapshot_csvs")
    combined_df, column_mapping = concat_csv_files(
        files, new_scratch_path(spark, "joined")
    )

    def cast_column(key: str) -> Column:
        raw_value = (
            named(column_mapping[key])
            if key in column_mapping
            else lit(None).cast("string")
        )
        data_type = JAM_TYPES.get(key)
        return (
            parse_number(raw_value, data_type)
            if isinstance(data_type, NumericType)
            else raw_value
        )

    non_null_names = (
        when(named(column_mapping[key]).isNotNull(), key)
        for key in sorted(column_mapping)
    )
    return combined_df.select(
        "row_index",
        "file_name",
        *(cast_column(key).alias(key.lower()) for key in ("time", *JAM_TYPES)),
        concat_ws(",", *non_null_names).alias("filled_columns"),
    )


def _cell_sql(key: str) -> str:
    cell_expr = f"cells['{key}']"
    type_name = JAM_TYPES[key].simpleString()
    cast_exprs = {
        "double": f"try_cast({cell_expr} AS DOUBLE)",
        "bigint": sql.parse_integer(cell_expr),
    }
    return f"{cast_exprs.get(type_name, cell_expr)} AS {key.lower()}"


CONCAT_SNAPSHOT_CSVS_SQL = f"""
SELECT row_number() OVER (ORDER BY file_name, pos) - 1 AS row_index, file_name,
       cells['time'] AS time, {", ".join(map(_cell_sql, JAM_TYPES))},
       coalesce(array_to_string(list_sort(map_keys(cells)), ','), '') AS filled_columns
FROM ({sql.csv_records(CSV_MISSING_MARKERS)})
"""
