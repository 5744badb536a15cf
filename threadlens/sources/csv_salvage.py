"""Recover valid comments from CSV exports with malformed quoting.

The result matches a sequential parser that tries to parse a record at each line, keeps it if it
is valid, and otherwise quarantines that line and moves on to the next. No task actually reads a
file sequentially: all candidate records are extracted and validated in parallel, and only valid
records that overlap on a line need to be resolved in order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lag,
    lit,
    posexplode,
    row_number,
    split,
    when,
)

from threadlens import schema
from threadlens.sources.csv_files import (
    QUARANTINED,
    extract_export_records,
    file_name,
    validate_records,
)
from threadlens.sources.csv_records import STRICT
from threadlens.support.scratch import materialize

STATUS_KEPT = "kept"
_LINE_KEY_COLUMNS = ["path", "line_no"]


def salvage_exports(lines_df: DataFrame, null_tokens: Sequence[str] = ()) -> DataFrame:
    """Return one row per kept record or quarantined line, covering each data line exactly once.

    A record is kept if :func:`parse_exports` would accept it and its quotes either enclose whole
    fields or are escaped by doubling inside them. Every row has ``file``, the 1-based starting
    ``line_no``, ``n_lines`` and ``status``. Kept rows have the comment columns; quarantined rows,
    including empty lines, have ``problem`` and ``raw`` text. Records are not deduplicated.
    """

    def validate_strict(df: DataFrame) -> DataFrame:
        stray_quote_error = when(
            ~col("opens") & ~STRICT.allows(col("text")), "stray_quote"
        )
        problem = coalesce(stray_quote_error, "problem")
        return validate_records(df, null_tokens).withColumn("problem", problem)

    candidates_df = extract_export_records(lines_df, STRICT)
    is_valid = col("problem").isNull()
    multiline_df = validate_strict(candidates_df.filter(col("n_lines") > 1))
    multiline_df = materialize(
        multiline_df.select(*candidates_df.columns, is_valid.alias("sound")), "records"
    )
    records_df = candidates_df.filter(col("n_lines") == 1).unionByName(
        _resolve_multiline_records(multiline_df)
    )
    return validate_strict(records_df).select(
        file_name(col("path")).alias("file"),
        "line_no",
        "n_lines",
        when(is_valid, STATUS_KEPT).otherwise(QUARANTINED).alias("status"),
        *(when(is_valid, col(name)).alias(name) for name in schema.COMMENTS),
        "problem",
        when(~is_valid, col("raw")).alias("raw"),
    )


def _resolve_multiline_records(records_df: DataFrame) -> DataFrame:
    """Keep the multiline records a sequential parser would accept and split the rest into lines."""
    columns = records_df.drop("sound").columns
    records_df = records_df.withColumn("last_no", col("line_no") + col("n_lines") - 1)
    records_df = records_df.join(
        _find_overlapping_records(records_df.filter("sound")), _LINE_KEY_COLUMNS, "left"
    )
    is_kept = col("sound") & col("overtaken").isNull()
    accepted_df = records_df.filter(is_kept)
    # Two records can only overlap where the last line of one is the first line of the other.
    boundary_lines_df = accepted_df.select(
        "path", explode(array("line_no", "last_no")).alias("line_no")
    )
    remaining_lines_df = (
        records_df.filter(~is_kept)
        .select(
            *_LINE_KEY_COLUMNS,
            "header",
            "crlf",
            posexplode(split("raw", "\n")).alias("step", "raw"),
        )
        .withColumn("line_no", col("line_no") + col("step"))
        .dropDuplicates(_LINE_KEY_COLUMNS)
        .join(boundary_lines_df, _LINE_KEY_COLUMNS, "anti")
        .withColumns({"n_lines": lit(1), "opens": STRICT.opens(col("raw"))})
    )
    return accepted_df.select(columns).union(remaining_lines_df.select(columns))


def _find_overlapping_records(valid_df: DataFrame) -> DataFrame:
    """Return the keys of valid records that start on the last line of a kept record.

    In a chain where each record starts on the last line of the previous one, the first is kept,
    the second dropped, the third kept, and so on. Only the line numbers of these chains are sorted
    per file.
    """
    end_lines_df = valid_df.select("path", col("last_no").alias("line_no"))
    successors_df = valid_df.select(*_LINE_KEY_COLUMNS, "last_no").join(
        end_lines_df, _LINE_KEY_COLUMNS, "semi"
    )
    file_window = Window.partitionBy("path").orderBy("line_no")
    is_second = ~lag("last_no").over(file_window).eqNullSafe(col("line_no"))
    offset_from_second = col("rank") - F.max(when(col("is_second"), col("rank"))).over(
        file_window
    )
    overlapping_df = (
        successors_df.withColumns(
            {"rank": row_number().over(file_window), "is_second": is_second}
        )
        .select(*_LINE_KEY_COLUMNS, (offset_from_second % 2 == 0).alias("overtaken"))
        .filter("overtaken")
    )
    return materialize(overlapping_df, "overtaken")
