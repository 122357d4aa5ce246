"""Strict parsing of CSV lines.

Spark's CSV parser is permissive: it accepts stray quotes, non-ASCII digits and many date formats,
and ``from_csv`` lets a line containing U+FFFF leak into the next row. To avoid loading ambiguous
data, each line is validated against a regex built from the table's declared schema, and only
matching lines are split and cast to that schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from tallyhouse.schemas import TableSpec

# Patterns for RFC 4180 text fields and typed values. Possessive quantifiers avoid stack overflows.
_TEXT_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_VALUE_PATTERNS = {
    "integer": r"[+-]?[0-9]+",
    "long": r"[+-]?[0-9]+",
    "decimal": r"[+-]?[0-9]+(?:\.[0-9]+)?",
    "timestamp_ntz": r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})?",
}


def _field_pattern(data_type: DataType, point_zero: bool) -> str:
    if data_type == StringType():
        return _TEXT_PATTERN
    suffix = r"(?:\.0)?" if point_zero and isinstance(data_type, IntegralType) else ""
    value_pattern = f"(?:{_VALUE_PATTERNS[data_type.typeName()]}{suffix})?"
    return f'(?:"{value_pattern}"|{value_pattern})'


def record_pattern(schema: StructType, point_zero: bool = False) -> str:
    """Build a record regex with exactly the schema's fields, each empty or in its type's format."""
    field_patterns = [_field_pattern(field.dataType, point_zero) for field in schema]
    return r"\A" + ",".join(field_patterns) + r"\z"


def is_skipped(spec: TableSpec) -> Column:
    """Check whether ``line_text`` is empty or a header. Headers may appear anywhere in a file."""
    return F.col("line_text").isin("", ",".join(spec.columns))


def parse_lines(
    lines: DataFrame, spec: TableSpec, *, point_zero: bool = False
) -> DataFrame:
    """Replace ``line_text`` with the table's typed columns and ``bad_line``.

    A well-formed line produces its parsed values, with empty fields as nulls, and a null
    ``bad_line``. A malformed line produces nulls, with its raw text in ``bad_line``. Other columns
    pass through unchanged. With ``point_zero``, integers may end in ``.0``, as written by tools
    that store integers as floats.
    """
    passthrough_columns = [name for name in lines.columns if name != "line_text"]
    line = F.col("line_text")
    raw_fields = F.when(
        line.rlike(record_pattern(spec.schema, point_zero)), _split_record(line)
    )
    unquoted_fields = [
        _unquote_field(F.col("cells")[index]).alias(name)
        for index, name in enumerate(spec.columns)
    ]
    typed_columns = {
        field.name: _cast_field(F.col("texts"), field, point_zero)
        for field in spec.schema
    }
    # A field that matches the pattern can still overflow its type or contain an invalid date.
    is_well_formed = F.col("cells").isNotNull()
    for name in spec.columns:
        if name not in spec.text_columns:
            is_well_formed &= F.col(name).isNotNull() | F.col("texts")[name].isNull()
    parsed_record = F.struct(
        *[
            F.when(F.col("well_formed"), F.col(name)).alias(name)
            for name in spec.columns
        ],
        F.when(~F.col("well_formed"), line).alias("bad_line"),
    )
    # The inline generator blocks predicate pushdown, which would repeat these steps in each filter.
    return (
        lines.withColumn("cells", raw_fields)
        .withColumn("texts", F.struct(*unquoted_fields))
        .withColumns(typed_columns)
        .withColumn("well_formed", is_well_formed)
        .select(*passthrough_columns, F.inline(F.array(parsed_record)))
    )


def _cast_field(
    unquoted_fields: Column, field: StructField, point_zero: bool
) -> Column:
    text = unquoted_fields[field.name]
    if point_zero and isinstance(field.dataType, IntegralType):
        text = F.substring_index(text, ".", 1)
    return text.try_cast(field.dataType)


def _split_record(line: Column) -> Column:
    """Split a valid record, preserving quotes. Most lines have none and use a plain comma split."""
    regex_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_TEXT_PATTERN}),")
    )
    return F.when(line.contains('"'), regex_fields).otherwise(F.split(line, ","))


def _unquote_field(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes. Empty fields become null."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
