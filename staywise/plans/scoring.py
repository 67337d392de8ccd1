"""Batch inference jobs that score customers with a saved release. No models are fitted here.

The release is loaded from the input directory unless ``release_dir`` points elsewhere, such as
the ``release`` directory written by a training run.
"""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.columns import KEY_COL, SCORE_COLUMNS, SNAPSHOT_COL, get_feature_names
from staywise.models.release import Release
from staywise.operators import cleaning, current, segments
from staywise.operators.encoding import Encoder
from staywise.plans import inputs
from staywise.sources.storage import Store

SERVED_MODEL = "Logistic"
SERVED_SCORE_COLUMN = SCORE_COLUMNS[SERVED_MODEL]


def assemble_saved_features(
    spark: SparkSession, data_dir: str, release_dir: str | None = None
) -> DataFrame:
    """Build feature vectors from raw snapshots using the saved encoding, scaling and order."""
    encoder = Encoder.load(Store(spark, release_dir or data_dir))
    vectors = encoder.assemble(
        inputs.read_snapshots(spark, data_dir), keep=[SNAPSHOT_COL, KEY_COL]
    )
    return inputs.deduplicate_snapshots(vectors)


def unseen_categories(
    spark: SparkSession, data_dir: str, release_dir: str | None = None
) -> DataFrame:
    """Find unseen categories in new snapshots, which silently get the fallback encoding."""
    encoder = Encoder.load(Store(spark, release_dir or data_dir))
    snapshots = inputs.deduplicate_snapshots(inputs.read_snapshots(spark, data_dir))
    return encoder.unseen_categories(snapshots).withColumnRenamed(
        "n_rows", "n_snapshots"
    )


def score_all_models(
    spark: SparkSession, data_dir: str, release_dir: str | None = None
) -> DataFrame:
    """Score training and test customers with every saved model, keeping their feature columns."""
    release = Release.load(Store(spark, release_dir or data_dir))
    split = inputs.read_split(spark, data_dir)
    score_columns = release.score_columns.values()
    return release.score(split).select(
        *inputs.BASE_COLUMNS, *score_columns, *get_feature_names(split)
    )


def score_new_accounts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    release_dir: str | None = None,
) -> DataFrame:
    """Score a new batch of raw, unlabelled snapshots with the saved encoder and models."""
    release = Release.load(Store(spark, release_dir or data_dir))
    feed = Store(spark, data_dir).read("account_feed")
    return score_feed(Store.for_output(spark, out_dir), feed, release)


def score_feed(out: Store, feed: DataFrame, release: Release) -> DataFrame:
    """Score raw snapshots and quarantine malformed ones, overwriting both output tables."""
    scored = release.score(cleaning.clean_customers(feed, labelled=False))
    quarantine_snapshots(out, feed)
    scores = scored.select(SNAPSHOT_COL, KEY_COL, *release.score_columns.values())
    return out.write("scores", inputs.deduplicate_snapshots(scores))


def quarantine_snapshots(out: Store, feed: DataFrame) -> None:
    """Overwrite the quarantine table with snapshots whose malformed total prevents scoring."""
    malformed = cleaning.malformed_totals(feed, labelled=False)
    out.write("malformed_snapshots", inputs.deduplicate_snapshots(malformed))


def upsert_current_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    release_dir: str | None = None,
    n_deliveries: int = 2,
) -> DataFrame:
    """Upsert existing customers, then feed batches in arrival order, into the current scores."""
    release = Release.load(Store(spark, release_dir or data_dir), [SERVED_MODEL])
    table = current.get_score_table(Store.for_output(spark, out_dir))
    scored_accounts = release.score(inputs.read_valid_accounts(spark, data_dir))
    table.upsert(current.build_initial_scores(scored_accounts, SERVED_SCORE_COLUMN))

    snapshots = inputs.read_snapshots(spark, data_dir)
    arrival = F.unix_micros("received_at")
    min_ts, max_ts = (
        ts or 0 for ts in snapshots.agg(F.min(arrival), F.max(arrival)).first()
    )
    bounds = [
        min_ts + (max_ts + 1 - min_ts) * i // n_deliveries
        for i in range(n_deliveries + 1)
    ]
    scored = release.score(snapshots)
    for start, end in pairwise(bounds):
        # Filter on the raw column so predicate pushdown lets the scan skip the other batches.
        time_range = (F.timestamp_micros(F.lit(ts)) for ts in (start, end - 1))
        batch = scored.filter(F.col("received_at").between(*time_range))
        table.upsert(current.build_score_updates(batch, SERVED_SCORE_COLUMN))
    table.compact()
    return current.with_origin(table.read()).select(
        KEY_COL, SNAPSHOT_COL, SERVED_SCORE_COLUMN, "origin"
    )


def retention_call_list(
    spark: SparkSession, data_dir: str, release_dir: str | None = None, length: int = 20
) -> DataFrame:
    """List each dealer's active customers with the highest churn risk, for a retention campaign."""
    release = Release.load(Store(spark, release_dir or data_dir), [SERVED_MODEL])
    scored = release.score(inputs.read_valid_accounts(spark, data_dir))
    return segments.build_call_list(scored, "dealer", SERVED_SCORE_COLUMN, length)
