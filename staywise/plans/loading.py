"""Jobs that ingest raw customer data and quarantine every rejected line and row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.columns import KEY_COL, REASON_COL
from staywise.operators import cleaning, validation
from staywise.plans import stages
from staywise.sources import exports
from staywise.sources.storage import Store, cached


def load_account_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the uploaded CSV files into one typed table, regardless of header order and case."""
    files_df = Store(spark, data_dir).read("account_exports")
    return stages.load_exports(Store.for_output(spark, out_dir), files_df)


def export_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine CSV lines that fail to load, with a rejection reason for the uploader."""
    lines_df = exports.parse_lines(Store(spark, data_dir).read("account_exports"))
    output_store = Store.for_output(spark, out_dir)
    # Cache to stop predicate pushdown from duplicating all the parsing expressions in the filter.
    with cached(
        lines_df.select("file_id", "line_no", REASON_COL, "line_text")
    ) as validated_df:
        return output_store.write(
            "rejected_lines", exports.rejected_lines(validated_df)
        )


def infer_export_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type and role, with counts that expose malformed numeric values."""
    return exports.infer_schema(Store(spark, data_dir).read("account_exports"))


def clean_accounts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the raw customer table and save the result for downstream jobs."""
    return stages.clean(
        Store.for_output(spark, out_dir), Store(spark, data_dir).read("accounts")
    )


def validate_accounts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine customer rows excluded from modelling and return counts by key and reason."""
    raw_df = Store(spark, data_dir).read("accounts")
    validated_df = validation.validate_customers(cleaning.clean_customers(raw_df))
    # Keep the raw totalcharges string alongside the cast value so malformed input can be debugged.
    dropped_df = cleaning.get_dropped_rows(raw_df).withColumn(
        "totalcharges_text", F.col("totalcharges")
    )
    rejected_df = validation.invalid_rows(validated_df).unionByName(
        cleaning.convert_values(dropped_df), allowMissingColumns=True
    )
    quarantine_df = Store.for_output(spark, out_dir).write("failing_rows", rejected_df)
    return quarantine_df.groupBy(KEY_COL, REASON_COL).agg(F.count("*").alias("n_rows"))
