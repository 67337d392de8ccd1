"""Reader for plain CSV tables whose files all share the same header."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staywise.columns import KEY_COL
from staywise.functions import sql
from staywise.functions.text import try_parse_sql

# Standard CSV: a header row, quotes escaped by doubling, and whitespace preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Candidate types for schema inference, in order of precedence.
_INFERABLE_TYPES = ("bigint", "double", "boolean")

# Placeholders that spreadsheets, databases and DataFrames write for missing or infinite numbers.
_MISSING_VALUE_PATTERN = (
    r"\A *+(?i:|na|n/a|#n/a|<na>|nan|null|none|[+-]?inf|[+-]?infinity)\z"
)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multi_line: bool = False,
    text_columns: Collection[str] = (KEY_COL,),
    missing_marks: bool = True,
) -> DataFrame:
    """Read a CSV file or directory, inferring column types unless ``schema`` is given.

    With ``multi_line``, quoted fields may span lines, but each file is read by a single task.
    Inference leaves ``text_columns`` (lowercase names) as strings. With ``missing_marks``, it
    treats placeholders such as 'NA' in numeric columns as nulls.

    A malformed line or mismatched header fails the job. Use :mod:`staywise.sources.exports` for
    uploads with inconsistent headers or malformed lines.
    """
    strict_options = {"enforceSchema": False, "mode": "FAILFAST"}
    df = spark.read.csv(
        path, schema=schema, multiLine=multi_line, **strict_options, **CSV_OPTIONS
    )
    return (
        df
        if schema is not None
        else _with_inferred_types(df, text_columns, missing_marks)
    )


def _with_inferred_types(
    df: DataFrame, text_columns: Collection[str], missing_marks: bool
) -> DataFrame:
    """Cast each column not in ``text_columns`` to the first type that all its values parse as.

    Spark's built-in inference reads a column as strings if it has a single 'nan' or 'NA'. Each
    distinct number would then be encoded as its own category, and the models would overfit badly.
    """

    def infer_type_sql(column: str) -> str:
        is_missing = f"{column} IS NULL OR {missing_marks} AND {column} RLIKE {sql.text(_MISSING_VALUE_PATTERN)}"
        cases = (
            f"WHEN bool_and({try_parse_sql(column, dtype)} IS NOT NULL OR {is_missing}) THEN '{dtype}'"
            for dtype in _INFERABLE_TYPES
        )
        return f"CASE {' '.join(cases)} END"

    columns = [sql.column(name) for name in df.columns]
    inferred_types = df.selectExpr(*map(infer_type_sql, columns)).first()
    select_exprs = (
        (
            column
            if dtype is None or name.lower() in text_columns
            else f"{try_parse_sql(column, dtype)} AS {column}"
        )
        for name, column, dtype in zip(df.columns, columns, inferred_types)
    )
    return df.selectExpr(*select_exprs)
