"""The stages from raw customers to evaluated models.

All stages work on one store. Each replaces its own tables there and reads only finished tables of
the stages before it. A stage that finishes is stamped with the identity of the tables it started
from, so a run continues with the first stage that did not finish or whose input has changed since.

    load_exports  accounts, rejected_lines
    clean         cleaned, malformed_totals
    encode        customers, invalid_rows, split_cutoffs, transform/, encoded, two reports
    select        importance, dropped_features, kept_features, pruned, a correlation report
    search        searches/<version>_<type>/
    refit         models/<version>_<type>_final/, the leaderboard report
    evaluate      release/, the Gini, gains and segment reports
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import wraps
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.columns import (
    KEY_COL,
    LABEL_COL,
    LEFT,
    SPLIT_COL,
    TRAIN,
    get_feature_names,
    require_columns,
)
from staywise.models import families
from staywise.models.release import Release
from staywise.models.search import Search, cross_validate
from staywise.models.training import TrainingSet
from staywise.operators import (
    cleaning,
    importance,
    metrics,
    profiling,
    segments,
    splitting,
    standings,
    validation,
)
from staywise.operators.encoding import Encoder
from staywise.plans.inputs import BASE_COLUMNS
from staywise.session import run_concurrently
from staywise.settings import DEFAULT_SETTINGS, Settings
from staywise.sources import exports
from staywise.sources.storage import (
    Store,
    UnfinishedTableError,
    cached,
    checkpoint_table,
)

_CUTOFFS_SCHEMA = "label int, seed bigint, draw bigint, ticket string, key string"
_IN_PROGRESS = "begun"


def _modelling_stage[R](stage: Callable[..., R]) -> Callable[..., R]:
    """Stamp every run of a stage that takes a store and settings."""

    @wraps(stage)
    def stamped(
        store: Store, settings: Settings = DEFAULT_SETTINGS, *args: Any, **kwargs: Any
    ) -> R:
        with _track_stage_run(store, stage.__name__, settings):
            return stage(store, settings, *args, **kwargs)

    return stamped


def load_exports(store: Store, files: DataFrame) -> DataFrame:
    """Load uploaded CSV files into a typed table, and quarantine the lines that do not fit."""
    with cached(exports.parse_lines(files)) as lines:
        store.write("rejected_lines", exports.rejected_lines(lines))
        return store.write("accounts", exports.get_accepted_rows(lines))


def clean(store: Store, raw: DataFrame | None = None) -> DataFrame:
    """Clean ``raw``, or else the loaded exports, and quarantine rows with a malformed total."""
    if raw is None:
        raw = store.read_finished("accounts").drop("file_id", "line_no")
    malformed = cleaning.malformed_totals(raw)
    cleaned = cleaning.clean_customers(raw)
    with _track_stage_run(store, "clean", DEFAULT_SETTINGS):
        _, stored = run_concurrently(
            store.spark,
            lambda: store.write("malformed_totals", malformed),
            lambda: store.write("cleaned", cleaned),
        )
    return stored


@_modelling_stage
def encode(store: Store, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Validate and split the cleaned table, fit the transform to the training rows and apply it."""
    cleaned = store.read_finished("cleaned")
    require_columns(cleaned, [KEY_COL, LABEL_COL, *settings.decile_features])
    customers = validation.validate_customers(cleaned).with_stored_suspects()
    drawn = splitting.with_split_hash(
        validation.get_valid_accounts(customers), settings.split_seed
    )
    valid = store.write("customers", drawn)
    cutoffs = splitting.find_cutoffs(valid, settings.test_share, settings.split_seed)
    split = splitting.apply_split(valid, cutoffs)

    encoder = Encoder.fit(splitting.get_training_rows(split))
    run_concurrently(
        store.spark,
        lambda: encoder.save(store.folder("transform")),
        lambda: store.write_rows("split_cutoffs", cutoffs, _CUTOFFS_SCHEMA),
        lambda: store.write("invalid_rows", validation.invalid_rows(customers)),
    )
    encoded = store.write(
        "encoded", encoder.encode(split, keep=BASE_COLUMNS), partition_by=SPLIT_COL
    )

    train = splitting.get_training_rows(encoded)
    reports = store.folder("reports")
    found = profiling.summarise(encoded, [*encoder.names(), LABEL_COL])
    run_concurrently(
        store.spark,
        lambda: reports.write_summary(
            "null_audit", profiling.null_audit(store.spark, found)
        ),
        lambda: reports.write_summary(
            "feature_profile", profiling.profile(train, found[TRAIN])
        ),
    )
    return encoded


@_modelling_stage
def select(
    store: Store,
    settings: Settings = DEFAULT_SETTINGS,
    encoded: DataFrame | None = None,
) -> DataFrame:
    """Rank the features of ``encoded``, or else of the stored table, and drop the trivial ones."""
    if encoded is None:
        encoded = store.read_finished("encoded")
    features = get_feature_names(encoded)
    train = splitting.get_training_rows(encoded)
    reports = store.folder("reports")
    columns = [*features, LABEL_COL]
    ranked, _ = run_concurrently(
        store.spark,
        lambda: store.write(
            "importance", _screen_features(TrainingSet.of(train, features), settings)
        ),
        lambda: reports.write_summary(
            "abs_correlation", profiling.abs_correlation(train, columns)
        ),
    )
    trivial = importance.get_low_importance_features(ranked)
    prune_features(store, encoded, [name for name in features if name not in trivial])
    return ranked


def prune_features(store: Store, encoded: DataFrame, kept: Sequence[str]) -> DataFrame:
    """Store both splits with only the ``kept`` features, in that order, and the two name lists."""
    dropped = [name for name in get_feature_names(encoded) if name not in kept]
    store.write_feature_list("dropped_features", dropped)
    store.write_feature_list("kept_features", kept)
    return store.write(
        "pruned", encoded.select(*BASE_COLUMNS, *kept), partition_by=SPLIT_COL
    )


@_modelling_stage
def search(
    store: Store,
    settings: Settings = DEFAULT_SETTINGS,
    encoded: DataFrame | None = None,
) -> list[Search]:
    """Tune each family on the training rows of ``encoded``, or else of the stored pruned table."""
    if encoded is None:
        encoded = store.read_finished("pruned")
    training = build_cv_training_set(encoded, settings)
    searches = []
    for model_type in settings.model_types:
        grid = settings.grid(model_type)
        found = cross_validate(
            training, model_type, grid, settings.scoring, settings.n_folds
        )
        found.save(_get_search_store(store, settings, model_type))
        searches.append(found)
    return searches


def build_cv_training_set(
    encoded: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> TrainingSet:
    """The complete training rows of an encoded table, dealt into validation folds."""
    train = splitting.get_training_rows(encoded)
    folded = splitting.assign_stratified_folds(
        train, settings.n_folds, settings.split_seed
    )
    return TrainingSet.of(folded, get_feature_names(encoded))


def load_searches(store: Store, settings: Settings = DEFAULT_SETTINGS) -> list[Search]:
    """Read back what :func:`search` stored."""
    return [
        Search.load(_get_search_store(store, settings, kind))
        for kind in settings.model_types
    ]


@_modelling_stage
def refit(
    store: Store,
    settings: Settings = DEFAULT_SETTINGS,
    encoded: DataFrame | None = None,
    params: Mapping[str, Mapping[str, Any]] | None = None,
) -> DataFrame:
    """Fit each type's ``params``, or else its stored search's best, to all the training rows.

    Saves the models and returns their leaderboard.
    """
    if encoded is None:
        encoded = store.read_finished("pruned")
    if params is None:
        params = {
            found.model_type: found.best_params
            for found in load_searches(store, settings)
        }
    training = TrainingSet.of(
        splitting.get_training_rows(encoded), get_feature_names(encoded)
    )
    models = {
        kind: families.fit_model(training, kind, chosen)
        for kind, chosen in params.items()
    }
    for model_type, model in models.items():
        families.save_model(
            get_model_store(store, settings, model_type), model_type, model
        )

    columns = families.score_columns(models)
    scored = families.with_scores(_repartition_for_scoring(encoded, training), models)
    scored = checkpoint_table(scored.select(SPLIT_COL, LABEL_COL, *columns.values()))
    names = [
        F.when(F.col("model_type") == kind, settings.model_name(kind))
        for kind in models
    ]
    board = standings.leaderboard(metrics.gini_by_model(scored, columns, [SPLIT_COL]))
    board = checkpoint_table(
        board.withColumn("model_name", F.coalesce(*names, "model_type"))
    )
    store.folder("reports").write_summary(
        f"{settings.version}_leaderboard", board, "position"
    )
    return board


def evaluate(store: Store, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Bundle the stored transform and final models as a release, and report on it.

    The features are those that the models were saved with. Importances are the final forest's, or
    the screening forest's in a run without one.
    """
    models = {
        kind: families.load_model(get_model_store(store, settings, kind), kind)
        for kind in settings.model_types
    }
    features = store.read_feature_list("kept_features")
    if any(list(model.features) != features for model in models.values()):
        raise ValueError(
            "the stored models predate the last feature selection; refit them"
        )
    release = Release(Encoder.load(store.folder("transform")).keeping(features), models)
    release.save(store.folder("release"))

    if "RF" in models:
        weights = models["RF"].importance(store.spark)
    else:
        weights = store.read_finished("importance").filter(~F.col("trivial"))
    cutoffs = [
        splitting.Cutoff(*row) for row in store.read_finished("split_cutoffs").collect()
    ]
    split = splitting.apply_split(store.read_finished("customers"), cutoffs)

    ginis = write_reports(store, split, release, weights, settings.decile_features)
    sizes = split.groupBy(SPLIT_COL).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col(LABEL_COL) == LEFT).alias("n_left"),
    )
    scored = ginis.select("model_type", SPLIT_COL, F.col("n").alias("n_scored"), "gini")
    summary = scored.join(sizes, SPLIT_COL).withColumn(
        "n_features", F.lit(len(features))
    )
    return summary.select(
        "model_type", SPLIT_COL, "n_rows", "n_left", "n_features", "n_scored", "gini"
    )


# The stages after cleaning, in order. They need nothing but the store.
MODELLING_STAGES = {
    stage.__name__: stage for stage in (encode, select, search, refit, evaluate)
}


def run_from(
    first: str, store: Store, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the named modelling stage and all after it; return the result of :func:`evaluate`.

    A stage that was stopped, or whose input has changed since it ran, cannot be skipped.
    """
    names = list(MODELLING_STAGES)
    if first not in names:
        raise ValueError(f"unknown stage {first!r}; choose from {', '.join(names)}")
    for name in ["clean", *names[: names.index(first)]]:
        if fault := _get_stale_reason(store, name, settings):
            raise UnfinishedTableError(f"the stage {name} {fault}")
    for name in names[names.index(first) :]:
        result = MODELLING_STAGES[name](store, settings)
    return result


def resume(store: Store, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """:func:`run_from` the first stage that is unfinished or out of date.

    Newly loaded exports are cleaned first. A stopped cleaning is refused, as only its caller knows
    which table it was reading.
    """
    if store.read_note("stamps/clean") not in (
        _IN_PROGRESS,
        _input_fingerprint(store, "clean", settings),
    ):
        clean(store)
    stale = (
        name for name in MODELLING_STAGES if _get_stale_reason(store, name, settings)
    )
    return run_from(next(stale, "evaluate"), store, settings)


def write_reports(
    store: Store,
    split: DataFrame,
    release: Release,
    importances: DataFrame,
    decile_features: Sequence[str],
) -> DataFrame:
    """Score cleaned, split customers once, write all reports, and return the Ginis."""
    reports = store.folder("reports")
    columns = release.score_columns
    importances = checkpoint_table(importances.select("feature", "importance"))

    def on_models() -> DataFrame:
        scored = checkpoint_table(
            release.score(split).select(SPLIT_COL, LABEL_COL, *columns.values())
        )
        return write_score_reports(store, scored, columns)

    def on_categories(rates: DataFrame) -> None:
        reports.write_csv(
            "churn_by_category", segments.build_category_report(rates, importances)
        )

    def on_numbers(rates: DataFrame) -> None:
        if not decile_features:
            return
        report = segments.build_decile_report(rates, importances, decile_features)
        reports.write_summary("churn_by_decile", report, "position")
        listed = importance.align_to_features(importances, decile_features)
        reports.write_summary("numeric_importance", listed, "slot")

    def on_segments() -> None:
        by_category, by_decile = segments.churn_by_segment(split, decile_features)
        run_concurrently(
            store.spark,
            lambda: on_categories(by_category),
            lambda: on_numbers(by_decile),
        )

    ginis, _ = run_concurrently(store.spark, on_models, on_segments)
    return ginis


def write_score_reports(
    store: Store, scored: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    """Write the Gini per split and the gains curve of each score column; return the Ginis."""
    reports = store.folder("reports")
    ginis = checkpoint_table(
        metrics.gini_by_model(scored, columns, [SPLIT_COL]).drop("n_rows", "auc")
    )
    reports.write_summary("gini", ginis)
    reports.write_summary(
        "gains_curves", metrics.build_gains_report(scored, columns.values())
    )
    return ginis


def get_model_store(store: Store, settings: Settings, model_type: str) -> Store:
    """Where a family's final model is kept."""
    return store.folder("models").folder(settings.model_name(model_type))


def _input_fingerprint(store: Store, stage: str, settings: Settings) -> str:
    """The identity of the tables that a stage would start from now."""
    searches = map(settings.search_name, settings.model_types)
    tables = {
        "clean": ["accounts"],
        "encode": ["cleaned"],
        "select": ["encoded"],
        "search": ["pruned"],
        "refit": [f"searches/{name}/fold_scores" for name in searches],
    }
    return " ".join(map(store.identity, tables.get(stage, [])))


def _stage_marker_name(stage: str, settings: Settings) -> str:
    """Each version of the settings keeps searches and models of its own."""
    own = stage in ("search", "refit")
    return f"stamps/{settings.version}_{stage}" if own else f"stamps/{stage}"


@contextmanager
def _track_stage_run(store: Store, stage: str, settings: Settings) -> Iterator[None]:
    started_from = _input_fingerprint(store, stage, settings)
    store.write_note(_stage_marker_name(stage, settings), _IN_PROGRESS)
    yield
    store.write_note(_stage_marker_name(stage, settings), started_from)


def _get_stale_reason(store: Store, stage: str, settings: Settings) -> str | None:
    stamp = store.read_note(_stage_marker_name(stage, settings))
    if stamp == _IN_PROGRESS:
        return "was begun but never completed"
    if stamp != _input_fingerprint(store, stage, settings):
        return "has not run on its present input"
    return None


def _screen_features(training: TrainingSet, settings: Settings) -> DataFrame:
    """The screening forest's ranked importances, with its ``n`` rows and ``train_accuracy``."""
    forest = families.fit_model(training, "RF", settings.screening_forest)
    scores = _repartition_for_scoring(training.rows, training).select(
        LABEL_COL, forest.score().alias("score")
    )
    fit = metrics.accuracy(checkpoint_table(scores), by=[]).first()
    found = forest.importance(training.rows.sparkSession)
    return importance.rank_importance(found, settings.trivial_beyond).withColumns(
        {"n": F.lit(fit.n).cast("bigint"), "train_accuracy": F.lit(fit.accuracy)}
    )


def _repartition_for_scoring(rows: DataFrame, training: TrainingSet) -> DataFrame:
    """Let all cores share in applying thousands of trees to a table that has few files."""
    return rows.repartition(training.cores) if training.is_small else rows


def _get_search_store(store: Store, settings: Settings, model_type: str) -> Store:
    return store.folder("searches").folder(settings.search_name(model_type))
