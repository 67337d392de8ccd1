"""Strict string parsing. Spark's built-in casts also accept values such as '1d', 'NaN' or 'y'."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from staywise.functions import sql

# Valid input for each type. Possessive quantifiers prevent backtracking, so matching is linear-time.
_INTEGER_PATTERN = r"\A-?+[0-9]++\z"
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z",
    "boolean": r"\A(?i:true|false)\z",
}

# One CSV field and its leading comma: either fully quoted with inner quotes doubled, or without quotes.
_CSV_FIELD_PATTERN = r',(?:"((?:[^"]++|"")*+)"|([^",]*+))'


def try_parse_sql(text: str, type_name: str) -> str:
    """Return SQL that casts the expression ``text`` to ``type_name``, giving null for invalid input."""
    is_valid = f"{text} RLIKE {sql.text(_TYPE_PATTERNS[type_name])}"
    return f"CASE WHEN {is_valid} THEN try_cast({text} AS {type_name}) END"


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quoting is malformed."""
    prefixed = F.concat(F.lit(","), line)
    # A line cannot contain a newline, so it is safe to use one as the field delimiter.
    newline_delimited = F.regexp_replace(prefixed, _CSV_FIELD_PATTERN, "\n$1$2")
    unquoted = F.replace(F.substr(newline_delimited, F.lit(2)), F.lit('""'), F.lit('"'))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        prefixed.rlike(rf"\A(?:{_CSV_FIELD_PATTERN})++\z"), F.split(unquoted, "\n")
    )


def lower_case(text: Column) -> Column:
    """Like ``lower``, with an ASCII fast path that avoids the JVM's slow load of Unicode case tables."""
    return F.when(
        F.length(text) == F.octet_length(text),
        F.translate(text, ascii_uppercase, ascii_lowercase),
    ).otherwise(F.lower(text))
