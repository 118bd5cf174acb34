"""Column expressions for splitting raw CSV records and validating and casting their fields.

Spark's CSV reader tolerates malformed quoting and accepts padded or signed numbers, so it cannot
identify invalid records. These expressions strictly enforce the source file format.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparehouse.schemas import Field, Table

# A field either contains no double quotes or is quoted with embedded quotes doubled. Possessive quantifiers
# prevent backtracking, so matching takes linear time and cannot overflow the stack on long fields.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^",]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_TEXT = rf'"?+((?<="){_QUOTED_TEXT}|[^",]*+)"?+,'

# Accepted format for each type. Range checking is left to the cast.
_TYPE_PATTERNS = {
    "int": "-?[0-9]+",
    "bigint": "-?[0-9]+",
    "decimal": r"-?[0-9]+(\.[0-9]+)?",
    "date": "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}

# Values guaranteed to be in range: integers with fewer digits than the type's maximum, and dates valid in any year.
_SAFE_RANGE_PATTERNS = {
    "int": "-?[0-9]{1,9}+",
    "bigint": "-?[0-9]{1,18}+",
    "date": "[1-9][0-9]{3}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])(?<!02-29|02-3.|0[469]-31|11-31)",
}


def split_fields(record: Column) -> Column:
    """Split a record into fields and strip their enclosing quotes. Return null if the quoting is malformed."""
    unquoted = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_FIELD_TEXT))
    return F.when(~record.contains('"'), F.split(record, ",")).when(
        record.rlike(_RECORD), unquoted
    )


def field_text(raw: Column) -> Column:
    """Unescape a field from ``split_fields``, returning null if it is empty. Whitespace is not trimmed."""
    return F.when(raw != "", F.replace(raw, F.lit('""'), F.lit('"')))


def field_value(raw: Column, sql_type: str) -> Column:
    """Cast an already validated field from ``split_fields`` to ``sql_type``. Empty fields become null."""
    return (
        field_text(raw)
        if sql_type == "string"
        else F.when(raw != "", raw.try_cast(sql_type))
    )


def try_cast_text(text: Column, sql_type: str) -> Column:
    """Cast unvalidated text to a numeric or date type. Return null if it is malformed or out of range."""
    pattern = _TYPE_PATTERNS[sql_type.partition("(")[0]]
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(sql_type))


def passes_fast_validation(record: Column, table: Table) -> Column:
    """Validate a record against the table schema with a single regex match.

    Invalid records never pass, and nearly all valid ones do. The exceptions need arithmetic to
    validate, such as leap days and amounts that must be rounded.
    """
    return record.rlike(
        r"\A" + ",".join(map(_fast_field_pattern, table.fields)) + r"\z"
    )


def _fast_field_pattern(field: Field) -> str:
    if field.type == "string":
        quantifier = f"{{{int(field.required)},{field.width}}}+"
        return f'(?:[^",]{quantifier}|"(?:[^"]|""){quantifier}")'
    if field.type in _SAFE_RANGE_PATTERNS:
        pattern = _SAFE_RANGE_PATTERNS[field.type]
    else:
        precision, scale = map(int, re.findall("[0-9]+", field.type))
        pattern = rf"-?[0-9]{{1,{precision - scale}}}+(?:\.[0-9]{{1,{scale}}}+)?"
    alternatives = (
        [pattern, f'"{pattern}"']
        if field.required
        else [pattern, "", f'"{pattern}"', '""']
    )
    return f"(?:{'|'.join(alternatives)})"
