"""Column expressions for tab-separated line files.

Article and link files arrive as raw text lines: fields are separated by a tab, there is no
quoting or escaping, and a line may end with a carriage return left over from a CRLF file.
Everything here is a built-in Spark expression, so parsing stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"


def strip_cr(line: Column) -> Column:
    """Remove exactly one carriage return at the very end of the line, if there is one.

    Written with ``endswith`` and ``substring`` rather than a regular expression, which is
    several times slower per line.
    """
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def tab_fields(line: Column) -> Column:
    """Split a line on tabs, keeping empty and trailing fields."""
    return F.split(line, TAB, -1)


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split line, NULL when the line has fewer fields."""
    return F.get(fields, index)


def has_tab(line: Column) -> Column:
    return F.instr(line, TAB) > 0


def relationship_kind(relationship: Column) -> Column:
    """Normalise a relationship label: surrounding white space removed, lower-cased."""
    return F.lower(F.regexp_replace(relationship, r"^\s+|\s+$", ""))
