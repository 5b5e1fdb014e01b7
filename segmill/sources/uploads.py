"""Read and validate uploaded customer CSV files. Each file is accepted or rejected as a whole.

The CSV dialect is strict. A leading byte order mark is stripped, lines end in LF or CRLF, and empty
lines are skipped. A field either contains no quotes or commas, or is fully enclosed in double quotes
with inner quotes doubled; multiline fields are not supported. Each file has its own header, so columns
may appear in any order. Each file is validated and cast within a single row, so no shuffle is needed.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    col,
    concat,
    concat_ws,
    exists,
    explode,
    expr,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
)

from segmill.schema import CSV_HEADERS, CUSTOMER_ID, GENRE, NUMERIC_FEATURES
from segmill.sources.tables import load

STATUS_OK = "ok"

# Cell values that are treated as null.
NULL_VALUES = ("", "NA", "N/A", "NULL", "NaN")

NUMBER_PATTERN = r"\A *[+-]?[0-9]{1,18}(\.[0-9]+)? *\z"

_CSV_FILE_OPTIONS = {"pathGlobFilter": "*.[cC][sS][vV]", "recursiveFileLookup": True}

# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_CSV_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_VALID_LINE_PATTERN = rf"\A(?:{_CSV_FIELD_PATTERN})(?:,(?:{_CSV_FIELD_PATTERN}))*+\z"


def read_upload_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV files at ``path`` into the upload table schema, one row per file.

    ``file_id`` is a hash of the path and content, so a corrected file with the same name counts as a new file.
    Files do not identify their sender, so ``mall_id`` is null. A file that is not valid UTF-8 has null content
    and is treated as not found.
    """
    binary_df = load(spark.read.format("binaryFile").options(**_CSV_FILE_OPTIONS), path)
    return _to_upload_schema(_decode_files(binary_df)).unionByName(
        _select_zero_byte_files(binary_df)
    )


def read_zero_byte_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_upload_folder``, but return only the zero-byte files."""
    return _select_zero_byte_files(
        load(spark.read.format("binaryFile").options(**_CSV_FILE_OPTIONS), path)
    )


def stream_upload_folder(
    spark: SparkSession, path: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Streaming version of ``read_upload_folder`` that picks up files arriving under new names.

    Zero-byte files are not included; read them with ``read_zero_byte_uploads``.
    """
    schema = load(spark.read.format("binaryFile"), path).schema
    reader = spark.readStream.format("binaryFile").schema(schema)
    return _to_upload_schema(
        _decode_files(
            reader.load(path, maxFilesPerTrigger=files_per_batch, **_CSV_FILE_OPTIONS)
        )
    )


def validate_files(files_df: DataFrame, optional: Collection[str] = ()) -> DataFrame:
    """Validate each file and add the ``verdict``, ``culprits``, ``data_rows`` and typed ``records`` columns.

    ``verdict`` is the first matching status of not_found, parse_error, empty, missing_columns and
    bad_type, otherwise ok. ``culprits`` lists the missing or mistyped columns. Only accepted files
    have ``records``. Columns in ``optional`` may be missing, in which case their values are null.
    """
    raw_lines = split(regexp_replace("content", "\\A\ufeff", ""), r"\r?\n")
    lines = col("lines")
    missing_cols = _format_invalid_columns(
        lambda name: lit(name not in optional) & (col(f"places.{name}") < 0)
    )
    parsed_df = (
        files_df.withColumn(
            "lines", transform(array_remove(raw_lines, ""), _parse_csv_line)
        )
        .withColumn("header", get(lines, 0))
        .withColumn("places", _find_header_indexes(col("header")))
        .withColumn(
            "cells", transform(F.slice(lines, 2, size(lines)), _extract_required_cells)
        )
        .withColumns(
            {
                "lacking": missing_cols,
                "mistyped": _format_invalid_columns(_has_type_error),
            }
        )
    )
    has_malformed_line = exists(
        lines, lambda line: line.isNull() | (size(line) > size("header"))
    )
    validated_df = parsed_df.withColumn(
        "verdict",
        when(isnull("content"), "not_found")
        .when(has_malformed_line, "parse_error")
        .when(size(lines) < 2, "empty")
        .when(col("lacking") != "", "missing_columns")
        .when(col("mistyped") != "", "bad_type")
        .otherwise(STATUS_OK),
    )
    status = col("verdict")
    return validated_df.select(
        *files_df.columns,
        status,
        when(status == "missing_columns", col("lacking"))
        .when(status == "bad_type", col("mistyped"))
        .alias("culprits"),
        when(~status.isin("not_found", "parse_error"), size("cells"))
        .cast("long")
        .alias("data_rows"),
        when(status == STATUS_OK, transform("cells", typed_record)).alias("records"),
    )


def extract_customer_rows(validated_df: DataFrame) -> DataFrame:
    """Explode accepted files into one typed row per data line, with file metadata and the line index."""
    # With a plain explode, Spark infers a filter on the records and pushes it down to the scan. That inlines
    # all the parsing expressions into the filter, where the whole file would be re-parsed for every line.
    exploded_df = validated_df.selectExpr(
        "file_id",
        "mall_id",
        "received_at",
        "posexplode_outer(records) AS (line, record)",
    )
    return exploded_df.filter(isnotnull("line")).select(
        "file_id", "mall_id", "received_at", "line", "record.*"
    )


def nullify_missing(value: Column) -> Column:
    """Replace any of the ``NULL_VALUES`` with null."""
    return when(~value.isin(*NULL_VALUES), value)


def typed_record(cells: Column) -> Column:
    """Cast a struct of validated strings to typed values, truncating any fractional part of the id."""
    id_integer_part = substring_index(trim(cells[CUSTOMER_ID]), ".", 1)
    numeric_cols = [cells[name].cast("double").alias(name) for name in NUMERIC_FEATURES]
    return struct(
        id_integer_part.cast("long").alias(CUSTOMER_ID),
        cells[GENRE].alias(GENRE),
        *numeric_cols,
    )


def _decode_files(binary_df: DataFrame) -> DataFrame:
    return binary_df.select(
        _normalize_file_uri("_metadata.file_path"),
        expr(
            "convert_timezone(current_timezone(), 'UTC', modificationTime) AS received_at"
        ),
        expr("try_validate_utf8(CAST(content AS string)) AS content"),
    )


def _select_zero_byte_files(binary_df: DataFrame) -> DataFrame:
    """Return upload rows for zero-byte files, which Spark lists but does not scan. They still need validation.

    Spark already holds the file listing, so it is sent to the executors without passing through Python.
    """
    listed_df = binary_df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(binary_df._jdf.inputFiles()))
    )
    scanned_df = binary_df.select(_normalize_file_uri("_metadata.file_path"))
    zero_byte_df = listed_df.select(_normalize_file_uri("col")).join(
        scanned_df, "file_name", "left_anti"
    )
    return _to_upload_schema(
        zero_byte_df.selectExpr(
            "*", "CAST(NULL AS timestamp_ntz) AS received_at", "'' AS content"
        )
    )


def _to_upload_schema(files_df: DataFrame) -> DataFrame:
    return files_df.selectExpr(
        "xxhash64(file_name, content) AS file_id", "bigint(NULL) AS mall_id", "*"
    )


def _normalize_file_uri(uri_col: str) -> Column:
    """Normalize a file URI by removing an empty host, so that ``file:///a`` matches ``file:/a``."""
    return regexp_replace(uri_col, ":///", ":/").alias("file_name")


def _parse_csv_line(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""

    def unquote(field):
        inner = field.substr(lit(2), length(field) - 2)
        return when(
            field.startswith('"'), replace(inner, lit('""'), lit('"'))
        ).otherwise(field)

    fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_CSV_FIELD_PATTERN}),"), 1
    )
    fast_path = when(~line.contains('"'), split(line, ","))
    return fast_path.when(line.rlike(_VALID_LINE_PATTERN), transform(fields, unquote))


def _find_header_indexes(header_row: Column) -> Column:
    """Return the zero-based index of each required column's first occurrence, or -1 if it is missing."""
    indexes = {
        name: array_position(header_row, header) - 1
        for name, header in CSV_HEADERS.items()
    }
    return struct(*(index.cast("int").alias(name) for name, index in indexes.items()))


def _extract_required_cells(fields: Column) -> Column:
    cells = {name: get(fields, col(f"places.{name}")) for name in CSV_HEADERS}
    return struct(*(nullify_missing(cell).alias(name) for name, cell in cells.items()))


def _has_type_error(name: str) -> Column:
    has_non_numeric = exists(
        "cells",
        lambda cells: cells[name].isNotNull() & ~cells[name].rlike(NUMBER_PATTERN),
    )
    return ~has_non_numeric if name == GENRE else has_non_numeric


def _format_invalid_columns(is_invalid) -> Column:
    return concat_ws(
        "|", *(when(is_invalid(name), header) for name, header in CSV_HEADERS.items())
    )
