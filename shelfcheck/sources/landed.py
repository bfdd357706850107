"""Landed CSV drops, parsed with Spark expressions.

Landed files arrive as one row per text line: ``file_name`` (like
``landing/<workspace>/<yyyy-mm-dd>/<dataset>.csv``), ``line_no`` (1 is the
header), ``line`` and ``landed_at``. Parsing works line by line with JVM
regular expressions, so the lines of one file are spread over many tasks:

* a field is a quoted run (``"..."`` with ``""`` for a quote) or an
  unquoted run without commas; a trailing carriage return and a leading
  byte-order mark are not data;
* each field is converted strictly to its column type; a row with more
  fields than the table, or a non-null value that does not convert, makes
  its whole file bad.

Per-file verdicts are small (one row per file) and are joined back to lines
by file name; no file's lines are ever gathered into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcheck.functions.dates import parse_date_auto

# One CSV field: a quoted run with doubled quotes, or a run without commas.
# Possessive repeats keep long fields off the matcher's stack.
FIELD_PATTERN = r'(?:^|(?<=,))("(?:[^"]++|"")*+"|[^,]*+)'

# Null spellings: the bulk load knows only NULL and the unquoted empty field;
# the quality scan also treats N/A, NA and a quoted empty string as null.
LOAD_NULLS = ("NULL",)
SCAN_NULLS = ("", "NULL", "N/A", "NA")

LOAD, SCAN = "load", "scan"

# The folder part of a file name, which names its drop.
DROP_FOLDER = r"^(.*/)[^/]*\z"

_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def landed_lines(landed: DataFrame) -> DataFrame:
    """Lines with their drop folder and dataset, cleaned of CR and byte-order mark."""
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, "^\ufeff", "")).otherwise(text)
    return landed.select(
        "file_name",
        F.regexp_extract("file_name", DROP_FOLDER, 1).alias("drop_folder"),
        F.regexp_extract("file_name", r"([^/]+)\.csv\z", 1).alias("dataset"),
        "line_no", text.alias("text"), "landed_at")


def split_fields(text: Column) -> Column:
    """Raw fields of a CSV line (quotes kept), as an array."""
    return F.when(text == "", F.array(F.lit(""))).otherwise(
        F.regexp_extract_all(text, F.lit(FIELD_PATTERN), 1))


def _is_quoted(raw: Column) -> Column:
    return raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)


def unquote(raw: Column) -> Column:
    """A raw field's value: quotes removed and doubled quotes undone."""
    inner = F.replace(raw.substr(F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))
    return F.when(_is_quoted(raw), inner).otherwise(raw)


def field_text(raw: Column, nulls: str) -> Column:
    """Field value as text, or null under the given null spellings."""
    value = unquote(raw)
    if nulls == LOAD:
        is_null = raw.isNull() | (raw == "") | raw.isin(list(LOAD_NULLS))
    else:
        is_null = raw.isNull() | value.isin(list(SCAN_NULLS))
    return F.when(is_null, F.lit(None).cast("string")).otherwise(value)


def convert(text: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(typed value, converted-ok) for a text value; null text is always ok."""
    if isinstance(dtype, T.StringType):
        return text, F.lit(True)
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        value = F.when(text.rlike(_INTEGER), text.try_cast(dtype))
    elif isinstance(dtype, T.DecimalType):
        value = F.when(text.rlike(_DECIMAL), text.try_cast(dtype))
    elif isinstance(dtype, T.DateType):
        value = parse_date_auto(text)
    elif isinstance(dtype, T.BooleanType):
        value = F.when(text == "1", F.lit(True)).when(text == "0", F.lit(False))
    else:
        value = text.try_cast(dtype)
    return value, text.isNull() | value.isNotNull()


def with_texts(lines: DataFrame, width: int, nulls: str = LOAD) -> DataFrame:
    """Add ``_t0.._t{width-1}``: each raw field's text (null per the null rule).

    Each field's text is projected once, so conversions that look at it
    several times reference a column instead of repeating its expression.
    """
    texts = [field_text(F.get(F.col("_f"), i), nulls).alias(f"_t{i}") for i in range(width)]
    return lines.select("*", *texts)


def field_values(schema: T.StructType, strict: Sequence[str] | None = None,
                 max_fields: Column | None = None) -> tuple[list[Column], Column]:
    """Typed values from the texts ``_t{i}`` by position, and a row-ok flag.

    Short rows are padded with nulls. A row is not ok when it has more than
    ``max_fields`` fields (default: the schema's width) or when a non-null
    value of a ``strict`` column (default: all) does not convert.
    """
    strict = schema.fieldNames() if strict is None else strict
    limit = F.lit(len(schema.fields)) if max_fields is None else max_fields
    values, row_ok = [], F.size(F.col("_f")) <= limit
    for i, fld in enumerate(schema.fields):
        value, ok = convert(F.col(f"_t{i}"), fld.dataType)
        values.append(value.cast(fld.dataType).alias(fld.name))
        if fld.name in strict:
            row_ok = row_ok & ok
    return values, row_ok


def row_fault(schema: T.StructType) -> Column:
    """What keeps the texts ``_t{i}`` of a line out of a table: reason, bad_column and bad_value; null if nothing does.

    A row with more fields than the table is an ``extra_field``; else the first
    value by position that does not convert is the ``bad_value``.
    """
    text = F.lit(None).cast("string")
    fault = F.lit(None).cast("struct<reason:string,bad_column:string,bad_value:string>")
    for i, fld in reversed(list(enumerate(schema.fields))):
        if not isinstance(fld.dataType, T.StringType):
            _, ok = convert(F.col(f"_t{i}"), fld.dataType)
            fault = F.when(~ok, F.struct(F.lit("bad_value").alias("reason"), F.lit(fld.name).alias("bad_column"),
                                         F.col(f"_t{i}").alias("bad_value"))).otherwise(fault)
    extra = F.struct(F.lit("extra_field").alias("reason"), text.alias("bad_column"), text.alias("bad_value"))
    return F.when(F.size("_f") > len(schema.fields), extra).otherwise(fault)


def with_fields(lines: DataFrame) -> DataFrame:
    """Lines with their raw fields as ``_f``."""
    return lines.withColumn("_f", split_fields(F.col("text")))


def typed_rows(lines: DataFrame, schema: T.StructType, nulls: str = LOAD,
               strict: Sequence[str] | None = None, max_fields: Column | None = None) -> DataFrame:
    """Data lines (line_no > 1) as typed rows with a ``row_ok`` flag (see :func:`field_values`)."""
    data = with_texts(with_fields(lines.where(F.col("line_no") > 1)), len(schema.fields), nulls)
    values, row_ok = field_values(schema, strict, max_fields)
    keep = [c for c in ("file_name", "drop_folder", "dataset", "line_no", "landed_at") if c in lines.columns]
    return data.select(*keep, *values, row_ok.alias("row_ok"))


def file_verdicts(rows: DataFrame) -> DataFrame:
    """Per file: data rows and whether every row converted."""
    return rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_rows"), F.bool_and("row_ok").alias("file_ok"))


def files_of(landed: DataFrame, dataset: str) -> DataFrame:
    """Landed lines of files holding ``dataset`` (file name ends /<dataset>.csv)."""
    return landed.where(F.col("file_name").endswith(f"/{dataset}.csv"))


def scan_read(landed: DataFrame, dataset: str, schema: T.StructType, id_column: str) -> tuple[DataFrame, DataFrame]:
    """Read a dataset's landed files as the quality scan does.

    Null spellings are the scan's; a file is unreadable when a row has more
    fields than its header or a non-null ``id_column`` that is not an
    integer. One aggregation per file judges it (header width, widest row,
    id failures); the rows of readable files are then selected by file
    name. Returns (rows of readable files, per-file verdicts).
    """
    lines = with_texts(with_fields(landed_lines(files_of(landed, dataset))), len(schema.fields), SCAN)
    data = F.col("line_no") > 1
    _, id_ok = convert(F.col(f"_t{schema.fieldNames().index(id_column)}"), schema[id_column].dataType)
    verdicts = lines.groupBy("file_name").agg(
        F.count_if(data).alias("data_rows"),
        F.max(F.when(F.col("line_no") == 1, F.size("_f"))).alias("header_fields"),
        F.max(F.when(data, F.size("_f"))).alias("widest"),
        F.bool_or(data & ~id_ok).alias("bad_id"),
    ).withColumn("file_ok", F.coalesce(F.col("widest") <= F.coalesce("header_fields", F.lit(len(schema.fields))),
                                       F.lit(True)) & ~F.coalesce(F.col("bad_id"), F.lit(False)))
    values, _ = field_values(schema)
    readable = verdicts.where("file_ok").select("file_name")
    good = lines.where(data).join(readable, "file_name", "left_semi").select(
        "file_name", "drop_folder", "dataset", "line_no", "landed_at", *values)
    return good, verdicts


def csv_scan_inferred(landed: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Landed customers files as the scan reads them: (rows, unreadable files)."""
    good, verdicts = scan_read(landed, "customers", schema, "customer_id")
    out = good.select("file_name", "line_no", *schema.fieldNames())
    return out, verdicts.where(~F.col("file_ok")).select("file_name")


def bulk_rows(landed: DataFrame, dataset: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """A dataset's landed files as the bulk load converts them: (rows of good files, verdicts)."""
    rows = typed_rows(landed_lines(files_of(landed, dataset)), schema, LOAD)
    verdicts = file_verdicts(rows)
    good = rows.join(verdicts.where("file_ok").select("file_name"), "file_name", "left_semi")
    return good, verdicts
