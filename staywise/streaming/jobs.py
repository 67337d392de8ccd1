"""Incremental streaming jobs. Each run processes new files and returns the stored table.

Give each job its own ``out_dir``. It can be rerun at any time and resumes from its checkpoint,
including after a failure. Results are independent of arrival order and batch boundaries.
``files_per_batch`` limits the number of files processed in each micro-batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.columns import (
    KEY_COL,
    LABEL_COL,
    NUMERIC,
    SCORE_COLUMNS,
    SNAPSHOT_COL,
    SPLIT_COL,
)
from staywise.functions.numbers import percent
from staywise.models.release import Release
from staywise.operators import cleaning, current, encoding, metrics, profiling
from staywise.plans.scoring import SERVED_MODEL, SERVED_SCORE_COLUMN
from staywise.sources import exports
from staywise.sources.storage import Store, cached
from staywise.sources.versioned import VersionedTable
from staywise.streaming.runner import (
    catch_up,
    deduplicate_stream,
    publish_running_aggregate,
)


def stream_load_exports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest CSV uploads incrementally and return a per-file summary of accepted and rejected lines."""
    exports_df = Store(spark, data_dir).stream("account_exports", files_per_batch)
    output_store = Store.for_output(spark, out_dir)

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(exports.parse_lines(batch_df)) as parsed_df:
            output_store.append_batch(
                "accounts", batch_id, exports.get_accepted_rows(parsed_df)
            )
            output_store.append_batch(
                "rejected_lines", batch_id, exports.rejected_lines(parsed_df)
            )
            output_store.append_batch(
                "receipts", batch_id, exports.summarise_file_status(parsed_df)
            )

    catch_up(exports_df, output_store, load_batch)
    return output_store.read_batches("receipts")


def stream_score_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    release_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score each incoming snapshot exactly once using the saved models."""
    release = Release.load(Store(spark, release_dir or data_dir))
    feed_df = Store(spark, data_dir).stream("account_feed", files_per_batch)
    output_store = Store.for_output(spark, out_dir)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            malformed_df = cleaning.malformed_totals(batch_df, labelled=False)
            output_store.append_batch("malformed_snapshots", batch_id, malformed_df)
            scored_df = release.score(
                cleaning.clean_customers(batch_df, labelled=False)
            )
            scores_df = scored_df.select(
                SNAPSHOT_COL, KEY_COL, *release.score_columns.values()
            )
            output_store.append_batch("scores", batch_id, scores_df)

    catch_up(deduplicate_stream(feed_df, SNAPSHOT_COL), output_store, score_batch)
    return output_store.read_batches("scores")


def stream_current_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    release_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each customer's latest score, handling late and duplicate snapshots."""
    release = Release.load(Store(spark, release_dir or data_dir), [SERVED_MODEL])
    feed_df = Store(spark, data_dir).stream("account_feed", files_per_batch)
    output_store = Store.for_output(spark, out_dir)
    score_table = current.get_score_table(output_store)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        score_table.upsert(
            current.build_score_updates(release.score(batch_df), SERVED_SCORE_COLUMN)
        )

    catch_up(
        cleaning.clean_customers(feed_df, labelled=False), output_store, upsert_batch
    )
    return score_table.read().select(KEY_COL, SNAPSHOT_COL, SERVED_SCORE_COLUMN)


def stream_category_rates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update category codes and churn rates from labelled customer rows."""
    accounts_df = cleaning.clean_customers(
        Store(spark, data_dir).stream("accounts", files_per_batch)
    )
    counts_df = encoding.count_by_category(
        accounts_df.filter(F.col(LABEL_COL).isNotNull())
    )
    rates_df = counts_df.withColumn(
        "churn_rate_pct", percent(F.col("n_left"), F.col("n"))
    )
    output_store = Store.for_output(spark, out_dir)
    # Category cardinality grows with the number of customers, so each batch upserts only changed rows.
    rates_table = VersionedTable(
        output_store.folder("category_rates"), _get_latest_rates
    )
    catch_up(
        rates_df,
        output_store,
        lambda updates_df, _: rates_table.upsert(updates_df),
        output_mode="update",
    )
    return rates_table.read()


def stream_daily_feed_profile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    release_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Profile daily nulls and magnitudes of numeric features against the saved scaling parameters."""
    features = encoding.load_features(Store(spark, release_dir or data_dir))
    numeric_features = [feature for feature in features if feature.kind == NUMERIC]
    feed_df = Store(spark, data_dir).stream("account_feed", files_per_batch)
    cleaned_df = cleaning.clean_customers(feed_df, labelled=False)
    snapshots_df = cleaned_df.select(
        SNAPSHOT_COL, "taken_at", *(feature.name for feature in numeric_features)
    )
    profile_df = profiling.daily_input_profile(
        deduplicate_stream(snapshots_df, SNAPSHOT_COL), numeric_features
    )
    return publish_running_aggregate(
        profile_df, Store.for_output(spark, out_dir), "daily_profile"
    )


def stream_gains_curves(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each model's training and test gains curves from scored rows."""
    score_log_df = Store(spark, data_dir).stream("score_log", files_per_batch)
    return publish_running_aggregate(
        metrics.build_histogram_report(
            score_log_df, SCORE_COLUMNS.values(), by=[SPLIT_COL]
        ),
        Store.for_output(spark, out_dir),
        "gains_curves",
        derive=lambda counts_df: metrics.accumulate_gains(
            counts_df, ["pred_col", SPLIT_COL], edges=None
        ),
    )


def _get_latest_rates(rates: DataFrame) -> DataFrame:
    """Return the latest row per feature and category: the highest ``n``, since counts only increase."""
    latest_struct = F.max(F.struct("n", "n_left", "code", "churn_rate_pct")).alias(
        "latest"
    )
    key_cols = ["feature", "category"]
    return rates.groupBy(key_cols).agg(latest_struct).select(*key_cols, "latest.*")
