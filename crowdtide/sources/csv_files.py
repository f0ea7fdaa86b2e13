"""Parse hand-authored CSV files against a declared schema, matching columns by header name.

Spark's CSV source matches columns by position and applies one header to every file. These files have varying layouts,
may not be valid CSV, and must be audited individually. Each file's text is therefore split into records with native
expressions, in the task that scans it, and matched against its own header.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crowdtide import schemas
from crowdtide.functions.numbers import any_of, parse_number
from crowdtide.functions.times import parse_date
from crowdtide.operators.series import LAST_NON_NULL, SUM, Series
from crowdtide.operators.tables import compute_once

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_UNQUOTED_TEXT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_ANY_FIELD = rf'(?:"{_QUOTED_TEXT}"?)?+{_UNQUOTED_TEXT}'
_RECORD = rf"(?!\r?\n|\z){_ANY_FIELD}(?:,{_ANY_FIELD})*+"
_CLOSED_FIELD = rf'\G((?:"{_QUOTED_TEXT}"|(?!")){_UNQUOTED_TEXT}),'
_ENDS_INSIDE_QUOTES = rf'^(?:{_ANY_FIELD},)*+"{_QUOTED_TEXT}\z'

_INTEGER = r"^[+-]?\d+\z"
_DAY = r"^(?!0000)\d{4}-\d\d-\d\d"
_SECOND = rf"{_DAY} \d\d:\d\d:\d\d"


def parse_instant(text: Column) -> Column:
    """Parse a date (as midnight) or a datetime with an optional offset into a timestamp. The offset defaults to UTC."""
    normalized = (
        F.when(text.rlike(rf"{_DAY}\z"), F.concat(text, F.lit(" 00:00:00Z")))
        .when(text.rlike(rf"{_SECOND}\z"), F.concat(text, F.lit("Z")))
        .when(text.rlike(rf"{_SECOND}(?:Z|[+-]\d\d(?::?\d\d)?)\z"), text)
    )
    return normalized.try_cast("timestamp")


# Spark's casts also accept values such as 'yes', '1d' or '2025', so each parser validates the format first.
_PARSERS = {
    schemas.STRING: lambda text: text,
    schemas.BOOLEAN: lambda text: F.when(
        F.lower(text).isin("true", "false"), text.try_cast("boolean")
    ),
    schemas.INT: lambda text: F.when(text.rlike(_INTEGER), text.try_cast("int")),
    schemas.LONG: lambda text: F.when(text.rlike(_INTEGER), text.try_cast("long")),
    schemas.DOUBLE: parse_number,
    schemas.DATE: parse_date,
    schemas.TIMESTAMP: parse_instant,
}


def parse_csv_records(files_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse each ``file_text`` into one row per data record, or one placeholder row if it has no records.

    The output has the remaining columns of ``files_df``, plus:

    - the ``schema`` columns, null if missing from the header, empty, or not parseable as the declared type;
    - ``header``: the file's column names, null if the file is empty or unreadable;
    - ``record``: the raw record text, null in a placeholder row;
    - ``well_formed``: whether all quotes are closed and the field count matches the header;
    - ``mistyped``: whether any declared field has a value that cannot be parsed as its type.
    """
    passthrough_cols = [name for name in files_df.columns if name != "file_text"]
    lines, record, header, fields = map(
        F.col, ("_lines", "record", "header", "_fields")
    )

    lines_df = compute_once(
        files_df, _lines=F.regexp_extract_all("file_text", F.lit(_RECORD), 0)
    )
    with_header_df = compute_once(
        lines_df, header=F.transform(_split_raw_fields(F.get(lines, 0)), _unquote)
    )
    positions = {
        f"_position{n}": F.array_position(header, name).cast("int") - 1
        for n, name in enumerate(schema.names)
    }
    records_df = with_header_df.withColumns(positions).select(
        *passthrough_cols,
        header,
        *positions,
        F.explode_outer(F.slice(lines, 2, F.array_size(lines))).alias("record"),
    )
    fields_df = compute_once(records_df, _fields=_split_raw_fields(record))
    indices = range(len(schema))
    raw_df = fields_df.withColumns(
        {f"_raw{index}": F.get(fields, f"_position{index}") for index in indices}
    )
    text_df = compute_once(
        raw_df,
        **{
            f"_text{index}": _parse_field_text(F.col(f"_raw{index}"))
            for index in indices
        },
    )

    texts = [F.col(f"_text{index}") for index in indices]
    values = [_PARSERS[field.dataType](text) for field, text in zip(schema, texts)]
    well_formed = (F.size(fields) == F.size(header)) & (
        F.array_join(fields, ",") == record
    )
    return text_df.select(
        *passthrough_cols,
        header,
        record,
        F.coalesce(well_formed, F.lit(False)).alias("well_formed"),
        any_of(
            text.isNotNull() & value.isNull() for text, value in zip(texts, values)
        ).alias("mistyped"),
        *(value.alias(name) for name, value in zip(schema.names, values)),
    )


def read_table(
    files_df: DataFrame, schema: StructType, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Return the well-formed CSV records as typed rows, applying the given column renames."""
    records_df = parse_csv_records(files_df, schema).filter("well_formed")
    return records_df.drop(
        "header", "record", "well_formed", "mistyped"
    ).withColumnsRenamed(dict(renames or {}))


def split_into_chunks(lines_df: DataFrame, chunk_bytes: int) -> DataFrame:
    """Group the lines of large files into CSV chunks split at record boundaries, each with its file's header.

    ``lines_df`` has ``file_path``, ``line`` and ``place`` (the line's position in the file). Whether a line ends a
    record depends on all preceding quotes. Each line preserves the quote state, toggles it, or resets it to a fixed
    value, so the state can be derived from the last reset and the number of toggles since.
    """
    series = Series(("file_path",), "place").sized_for(lines_df)
    line = F.col("line")
    from_outside, from_inside, flips = map(
        F.col, ("from_outside", "from_inside", "flips")
    )
    df = compute_once(
        lines_df,
        from_outside=line.rlike(_ENDS_INSIDE_QUOTES).cast("int"),
        from_inside=F.concat(F.lit('"'), line).rlike(_ENDS_INSIDE_QUOTES).cast("int"),
    )
    increments = {
        "flips": (from_outside > from_inside).cast("int"),
        "bytes": F.octet_length(line) + 1,
    }
    df = series.with_running(df, SUM, increments)
    df = series.with_running(
        df,
        LAST_NON_NULL,
        {"settled": F.when(from_outside == from_inside, from_inside + flips)},
    )
    ends_record = (F.coalesce("settled", F.lit(0)) + flips) % 2 == 0

    # Backfill each line with the end offset of its record. An unterminated record extends to the end of the file.
    df = series.with_running(
        df, LAST_NON_NULL, {"end": F.when(ends_record, F.col("bytes"))}, backward=True
    )
    df = series.with_totals(
        df, {"header_end": F.min(F.when(~line.isin("", "\r"), F.col("end")))}
    )
    chunk_id = F.when(F.col("end") <= F.col("header_end"), -1).otherwise(
        F.floor(F.col("end") / chunk_bytes)
    )
    text = F.concat(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("place", line)))["line"], "\n"
        ),
        F.lit("\n"),
    )
    chunks_df = df.groupBy("file_path", chunk_id.alias("piece")).agg(text.alias("text"))

    is_header = F.col("piece").eqNullSafe(-1)
    headers_df = chunks_df.filter(is_header).select(
        "file_path", F.col("text").alias("header")
    )
    bodies_df = chunks_df.filter(~is_header & ~F.col("text").rlike(r"^(?:\r?\n)*+\z"))
    with_header_df = bodies_df.join(headers_df, "file_path", "full").orderBy(
        "file_path", F.asc_nulls_last("piece")
    )
    return with_header_df.select(
        "file_path", F.concat_ws("", "header", "text").alias("file_text")
    )


def _split_raw_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes and stopping before the first field with an unclosed quote."""
    quoted_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_CLOSED_FIELD), 1
    )
    return F.when(record.contains('"'), quoted_fields).otherwise(F.split(record, ","))


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(
        field
    )


def _parse_field_text(field: Column) -> Column:
    """Return a field's unquoted text. Empty fields, quoted or not, become null."""
    return F.when(~field.isin("", '""'), _unquote(field))
