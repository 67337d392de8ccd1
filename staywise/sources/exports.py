"""Parse uploaded CSV files, each stored as one row (``file_id``, ``csv_text``) with its own header.

Spark's CSV reader uses one header for all files and silently repairs malformed quotes. Senders need
to know which line was rejected and why, so lines are parsed with column expressions instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staywise.columns import (
    CATEGORICAL,
    KEY_COL,
    LABEL_COL,
    NUMERIC,
    REASON_COL,
    REQUIRED_COLUMNS,
)
from staywise.functions import sql
from staywise.functions.text import split_csv_line, lower_case, try_parse_sql
from staywise.sources.schemas import SCHEMAS

_LINE_END_PATTERN = r"\r?\n"
_LINE_PATTERN = r"(?:[^\n]*+\n|[^\n]++)"
_LINES_PER_CHUNK = 256
_FILE_ERRORS = ("empty_file", "bad_header")
_PARSE_STATUS_COLUMNS = ("is_data", REASON_COL, "line_text")

# Columns whose role cannot be inferred from their type.
_FIXED_ROLES = {
    KEY_COL: "key",
    LABEL_COL: "label",
    "seniorcitizen": CATEGORICAL,
    "totalcharges": NUMERIC,
}

# Candidate types in inference order, each mapped to the column that counts its parseable values.
_TYPE_COUNT_COLUMNS = {
    "bigint": "n_integer",
    "double": "n_number",
    "boolean": "n_boolean",
}


def parse_lines(files_df: DataFrame, schema: str = SCHEMAS["accounts"]) -> DataFrame:
    """Parse and validate every non-empty line. A file with none yields a single row numbered 0.

    An accepted data line has its typed values in the columns of ``schema``. A rejected line has a
    ``reason`` and its ``line_text``.
    """
    types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    names = F.lit(list(types))
    positions = F.transform(
        names, lambda name: F.array_position("header", name).cast("int") - 1
    )
    lines_df = _explode_lines(_with_header(files_df).withColumn("places", positions))

    # Use intermediate columns: a single expression would generate code too large for the JVM's JIT.
    raw_cols = {name: f"_text_{i}" for i, name in enumerate(types)}
    raw_exprs = (
        f"get(fields, get(places, {i})) AS {raw_col}"
        for i, raw_col in enumerate(raw_cols.values())
    )
    cast_exprs = (
        f"{_safe_cast_sql(raw_cols[name], dtype)} AS {sql.column(name)}"
        for name, dtype in types.items()
    )
    lines_df = lines_df.selectExpr("*", *raw_exprs).selectExpr("*", *cast_exprs)

    non_string_cols = [name for name, dtype in types.items() if dtype != "string"]
    cast_failed = " OR ".join(
        f"({sql.column(name)} IS NULL AND {raw_cols[name]} != '')"
        for name in non_string_cols
    )
    has_bad_value = F.col("is_data") & F.expr(cast_failed or "false")
    return (
        lines_df.withColumn(
            REASON_COL, _layout_error().when(has_bad_value, "bad_value")
        )
        .withColumn("line_text", F.when(F.isnotnull(REASON_COL), F.col("line_text")))
        .selectExpr(
            "file_id", "line_no", *_PARSE_STATUS_COLUMNS, *map(sql.column, types)
        )
    )


def get_accepted_rows(lines_df: DataFrame) -> DataFrame:
    """Return the valid, typed data rows from the output of :func:`parse_lines`."""
    return lines_df.filter(F.col("is_data") & F.isnull(REASON_COL)).drop(
        *_PARSE_STATUS_COLUMNS
    )


def rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, each with the first applicable reason."""
    rejected_df = lines_df.filter(F.col(REASON_COL).isNotNull())
    return rejected_df.select("file_id", "line_no", REASON_COL, "line_text")


def summarise_file_status(lines_df: DataFrame) -> DataFrame:
    """Return each file's status and its counts of accepted and rejected data lines."""
    reason = F.col(REASON_COL)
    status = F.when(reason.isin(*_FILE_ERRORS), reason).otherwise("loaded")
    return lines_df.groupBy("file_id", status.alias("status")).agg(
        F.count_if(F.col("is_data") & reason.isNull()).alias("n_accepted"),
        F.count_if(F.col("is_data") & reason.isNotNull()).alias("n_rejected"),
    )


def infer_schema(files_df: DataFrame) -> DataFrame:
    """Infer each column's type and modelling role, with counts of parseable values per type."""
    # Header lines are aggregated along with data lines to count the files that contain each column.
    cells_df = _explode_lines(_with_header(files_df)).select(
        "is_data",
        F.inline(F.when(_layout_error().isNull(), F.arrays_zip("header", "fields"))),
    )
    value = F.when(F.col("is_data") & (F.col("fields") != ""), F.col("fields"))
    cells_df = cells_df.withColumns({"column_name": F.col("header"), "value": value})
    counts_df = cells_df.groupBy("column_name").agg(
        F.count_if(~F.col("is_data")).alias("n_files"),
        F.count("value").alias("n_values"),
        *(
            F.expr(f"count({try_parse_sql('value', dtype)}) AS {name}")
            for dtype, name in _TYPE_COUNT_COLUMNS.items()
        ),
    )

    n_values = F.col("n_values")
    candidate_types = [
        F.when((n_values > 0) & (F.col(name) == n_values), dtype)
        for dtype, name in _TYPE_COUNT_COLUMNS.items()
    ]
    role_overrides = [
        F.when(F.col("column_name") == name, role)
        for name, role in _FIXED_ROLES.items()
    ]
    default_role = F.when(F.col("inferred_type") == "string", CATEGORICAL).otherwise(
        NUMERIC
    )
    inferred_df = counts_df.withColumn(
        "inferred_type", F.coalesce(*candidate_types, F.lit("string"))
    )
    return inferred_df.withColumn("role", F.coalesce(*role_overrides, default_role))


def _with_header(files_df: DataFrame) -> DataFrame:
    """Return each file's ``text``, header line number and column names (null if invalid)."""
    leading_text = F.regexp_extract(
        "text", rf"\A(?:{_LINE_END_PATTERN})*+{_LINE_PATTERN}", 0
    )
    first_non_empty = F.array_position(
        F.transform("top", lambda line: line != ""), True
    )
    names = F.transform(
        split_csv_line(F.get("top", F.col("header_no") - 1)), lower_case
    )
    has_unique_names = F.size(F.array_distinct("header")) == F.size("header")
    has_required_cols = (
        F.size(F.array_except(F.lit(list(REQUIRED_COLUMNS)), "header")) == 0
    )
    return (
        files_df.select(
            "file_id", F.regexp_replace("csv_text", "\\A\ufeff", "").alias("text")
        )
        .withColumn("top", F.split(leading_text, _LINE_END_PATTERN))
        .withColumn("header_no", F.coalesce(first_non_empty.cast("int"), F.lit(0)))
        .withColumn("header", names)
        .withColumn(
            "header", F.when(has_unique_names & has_required_cols, F.col("header"))
        )
        .drop("top")
    )


def _explode_lines(files_df: DataFrame) -> DataFrame:
    """Return one row per non-empty line, split into ``fields``, with its file's other columns.

    Files are repartitioned by chunk so that a very large upload is parsed in parallel by all tasks.
    """
    file_cols = [name for name in files_df.columns if name != "text"]
    chunks = F.regexp_extract_all(
        "text", F.lit(f"{_LINE_PATTERN}{{1,{_LINES_PER_CHUNK}}}+"), 0
    )
    indexed_chunks = F.posexplode_outer(F.when(F.col("header_no") > 0, chunks)).alias(
        "chunk", "piece"
    )
    chunks_df = (
        files_df.select(*file_cols, indexed_chunks)
        .repartition("file_id", "chunk")
        .withColumn("lines", F.split("piece", _LINE_END_PATTERN))
    )

    line_no = F.coalesce(
        F.col("chunk") * _LINES_PER_CHUNK + F.col("offset") + 1, F.lit(0)
    )
    return (
        chunks_df.select(
            *file_cols,
            "chunk",
            F.posexplode_outer("lines").alias("offset", "line_text"),
        )
        .filter(~F.col("line_text").eqNullSafe(""))
        .select(
            *file_cols,
            "line_text",
            line_no.alias("line_no"),
            (line_no > F.col("header_no")).alias("is_data"),
            split_csv_line(F.col("line_text")).alias("fields"),
        )
    )


def _safe_cast_sql(raw_col: str, type_name: str) -> str:
    """Build SQL that casts a field to the given type, yielding null if it is empty or invalid."""
    return (
        f"nullif({raw_col}, '')"
        if type_name == "string"
        else try_parse_sql(raw_col, type_name)
    )


def _layout_error() -> Column:
    """Return the reason a line's fields cannot be mapped to its header, or null if they can."""
    return (
        F.when(F.col("header_no") == 0, "empty_file")
        .when(F.col("header").isNull(), "bad_header")
        .when(F.col("fields").isNull(), "bad_quotes")
        .when(F.size("fields") != F.size("header"), "field_count")
    )
