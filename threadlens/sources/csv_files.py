"""CSV parsing, validation and writing for comment exports and predictions."""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    map_filter,
    map_from_arrays,
    replace,
    size,
    substring_index,
    transform,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from threadlens import schema
from threadlens.errors import SchemaError
from threadlens.sources.csv_records import (
    LENIENT,
    Quoting,
    join_lines,
    split_fields,
    without_final_return,
)
from threadlens.sources.tables import FileFormat
from threadlens.support import files
from threadlens.support.small import collect_at_most
from threadlens.support.workers import ship_package

RECORDS: schema.ColumnTypes = {
    "file": "string",
    **schema.COMMENTS,
    "extras": "map<string,string>",
    "problem": "string",
    "raw": "string",
    "verdict": "string",
}
MAX_EXTRA_COLUMNS = 1_000
ACCEPTED = "accepted"
QUARANTINED = "quarantined"

# Quotes are escaped by doubling, backslashes are literal, and whitespace and CRs are preserved.
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_INTEGER = r"\A[+-]?[0-9]+\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def parse_exports(lines: DataFrame, null_tokens: Sequence[str] = ()) -> DataFrame:
    """Parse the ``lines`` of CSV exports into typed, validated :data:`RECORDS`.

    Fields are mapped to columns using each file's header, and non-comment columns go to
    ``extras``. A header with a missing comment column or a duplicate name raises ``SchemaError``.
    Quarantined records include their ``problem`` and ``raw`` text. Only empty fields and
    ``null_tokens`` are parsed as null.

    The header also determines the line ending. If it ends with CRLF, then CRLF terminates a
    record; any other carriage return is treated as data.

    A line with an unclosed quote is quarantined on its own. If a later stray quote happens to
    close it, the lines in between are parsed as one record; use
    :mod:`threadlens.sources.csv_salvage` to recover those lines as well.
    """
    validated_df = validate_records(extract_export_records(lines), null_tokens).filter(
        col("text") != ""
    )
    is_invalid = col("problem").isNotNull()
    derived_columns = {
        "file": file_name(col("path")),
        "extras": map_filter("values", lambda name, _: ~name.isin(*schema.COMMENTS)),
        "raw": when(is_invalid, col("text")),
        "verdict": when(is_invalid, QUARANTINED).otherwise(ACCEPTED),
    }
    return validated_df.withColumns(derived_columns).select(*RECORDS)


def extract_export_records(lines: DataFrame, quoting: Quoting = LENIENT) -> DataFrame:
    """Return the :func:`join_lines` records after validating headers against the comment schema."""
    headers_df, records_df = join_lines(lines, quoting)
    missing_columns = array_except(lit(list(schema.COMMENTS)), "header")
    has_duplicates = size(array_distinct("header")) < size("header")
    invalid_headers_df = headers_df.filter((size(missing_columns) > 0) | has_duplicates)
    for path, missing_names in invalid_headers_df.select("path", missing_columns).take(
        1
    ):
        reason = f"lacks {missing_names}" if missing_names else "repeats a name"
        raise SchemaError(f"the header of {path} {reason}")
    return records_df


def validate_records(
    records_df: DataFrame, null_tokens: Sequence[str] = ()
) -> DataFrame:
    """Add the typed comment columns and ``problem``, the first validation error if any.

    Also adds ``text``, the record without its line ending, and ``values``, a map of column names
    to field values.
    """
    raw, fields = col("raw"), col("fields")
    if null_tokens:
        fields = transform(fields, lambda field: when(~field.isin(*null_tokens), field))
    values = when(size("fields") == size("header"), map_from_arrays("header", fields))
    typed_columns = {
        "created_utc": _parse_integer(col("created_utc")),
        "ups": _parse_number(col("ups")),
    }
    problem = coalesce(
        when(col("opens"), "unclosed_quote"),
        when(col("values").isNull(), "wrong_field_count"),
        *(when(col(key).isNull(), f"missing_{key}") for key in schema.KEY_COLUMNS),
        when(typed_columns["created_utc"].isNull(), "bad_created_utc"),
        when(typed_columns["ups"].isNull() & col("ups").isNotNull(), "bad_ups"),
    )
    return (
        records_df.withColumn(
            "text", when(col("crlf"), without_final_return(raw)).otherwise(raw)
        )
        .withColumn("fields", split_fields(col("text")))
        .withColumn("values", values)
        .withColumns({name: col("values")[name] for name in schema.COMMENTS})
        .withColumns({"problem": problem, **typed_columns})
    )


def get_valid_records(records_df: DataFrame) -> DataFrame:
    """Return the accepted records from :func:`parse_exports`, with ``file`` and ``extras``."""
    return records_df.filter(col("verdict") == ACCEPTED).select(
        "file", *schema.COMMENTS, "extras"
    )


def get_invalid_records(records_df: DataFrame) -> DataFrame:
    """Return the ``file``, ``problem`` and ``raw`` text of quarantined records."""
    return records_df.filter(col("verdict") == QUARANTINED).select(
        "file", "problem", "raw"
    )


def build_quarantine_report(records_df: DataFrame) -> DataFrame:
    """Count total, accepted and quarantined records for each ``file`` that has records.

    Quarantined records are broken down by their first validation error.
    """
    problem = col("problem")
    field_count_errors = ("wrong_field_count", "unclosed_quote")
    return records_df.groupBy("file").agg(
        count("*").alias("n_records"),
        count_if(col("verdict") == ACCEPTED).alias("n_good"),
        count_if(problem.isin(*field_count_errors)).alias("n_wrong_field_count"),
        count_if(problem.startswith("missing_")).alias("n_missing_value"),
        count_if(problem == "bad_created_utc").alias("n_bad_created_utc"),
        count_if(problem == "bad_ups").alias("n_bad_ups"),
    )


def infer_extra_columns(records_df: DataFrame) -> dict[str, Column]:
    """Return a column expression for each key in the ``extras`` of valid records.

    A column is cast to double if all its non-null values are numeric, and stays a string otherwise.
    """
    value = col("value")
    column_types_df = (
        records_df.select(explode("extras"))
        .groupBy("key")
        .agg(bool_and(value.isNull() | _parse_number(value).isNotNull()))
    )
    return {
        name: _parse_number(col("extras")[name]) if is_numeric else col("extras")[name]
        for name, is_numeric in sorted(
            collect_at_most(column_types_df, MAX_EXTRA_COLUMNS, "extra columns")
        )
    }


def file_name(path: Column) -> Column:
    """Return the URL-decoded basename of a path. Spark percent-encodes paths but not ``+``."""
    return url_decode(replace(substring_index(path, "/", -1), lit("+"), lit("%2B")))


def _parse_integer(field: Column) -> Column:
    return when(field.rlike(_INTEGER), field.try_cast("bigint"))


def _parse_number(field: Column) -> Column:
    """Parse a finite decimal number as a double, returning null for anything else."""
    value = field.try_cast("double")
    return when(field.rlike(_DECIMAL) & (F.abs(value) < float("inf")), value)


def unpack_deliveries(deliveries_df: DataFrame, folder: str) -> str:
    """Write each row's ``csv_text`` to ``<file_id>.csv`` in ``folder``, from the executors."""
    spark = deliveries_df.sparkSession
    ship_package(spark)
    folder = files.make_folder(spark, folder)
    texts_df = schema.require_columns(deliveries_df, schema.DELIVERIES).select(
        "file_id", "csv_text"
    )
    written_df = texts_df.mapInArrow(
        partial(_write_csv_texts, folder=folder), "file_id bigint"
    )
    written_df.write.format("noop").mode("append").save()
    return folder


def parse_delivery_id(file: Column) -> Column:
    """Extract the ``file_id`` from the name of a file written by :func:`unpack_deliveries`."""
    return substring_index(file, ".", 1).try_cast("bigint")


def _write_csv_texts(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_id, text in zip(batch["file_id"].to_pylist(), batch["csv_text"]):
            with files.create_atomically(f"{folder}/{file_id}.csv") as stream:
                stream.write(text.as_buffer())
        yield batch.select(["file_id"])


def write_csv(rows: DataFrame, folder: str, compression: str | None = None) -> None:
    """Write CSV files with a header to a new ``folder``, optionally compressed (e.g. 'gzip')."""
    rows.write.options(**_DIALECT).csv(folder, compression=compression)


def _read_csv(
    spark: SparkSession, folders: Sequence[str], layout: StructType
) -> DataFrame:
    # Use a non-empty nullValue so that quoted empty fields are read back as empty strings.
    reader = spark.read.schema(layout).options(
        **_DIALECT, multiLine=True, nullValue="\0"
    )
    return reader.csv(list(folders))


CSV = FileFormat(write_csv, _read_csv)
