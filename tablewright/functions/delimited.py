"""Parse fields and headers from CSV lines whose separator varies by file."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def detect_separator(header: Column) -> Column:
    """Return a semicolon if the header line contains one, otherwise a comma."""
    return F.when(header.contains(";"), ";").otherwise(",")


def _split_outside_quotes(line: Column, separator: str) -> Column:
    field_pattern = (
        rf'{separator}("(?:[^"]++|"")*+"(?={separator}|\z)|[^{separator}]*+)'
    )
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(separator), line), F.lit(field_pattern), 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(
        F.split(line, separator, -1)
    )


def split_fields(line: Column, separator: Column) -> Column:
    """Split a line into fields, preserving quotes and ignoring separators inside double quotes."""
    return F.when(separator == ";", _split_outside_quotes(line, ";")).otherwise(
        _split_outside_quotes(line, ",")
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled inner quotes."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def column_name(header: Column) -> Column:
    """Normalize a header to a column name: trim it and replace spaces and hyphens with underscores."""
    return F.translate(F.trim(header), " -", "__")
