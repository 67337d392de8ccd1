"""Tests that saves are atomic: a crash after any write leaves the previous version active."""

from itertools import count

from staywise.models import families
from staywise.models.linear import LogisticModel
from staywise.models.release import Release
from staywise.operators.encoding import Encoder, Feature
from staywise.sources.storage import Store, create_small_df


class SimulatedCrashError(Exception):
    pass


def make_release(spark, value):
    schema = "feature string, category string, code double"
    codes_df = create_small_df(spark, [("plan", "tv", value)], schema)
    encoder = Encoder([Feature("plan", "categorical", value, 1.0)], codes_df)
    return Release(encoder, {"Logistic": LogisticModel(("plan",), (value,), value)})


def iter_interrupted_saves(monkeypatch, save):
    """Retry ``save`` until it completes, crashing one write later each time and yielding after each crash."""
    for n_writes in count(1):
        write_counter = count(1)

        def write_and_maybe_crash(*args, original=Store.write):
            result = original(*args)
            if next(write_counter) == n_writes:
                raise SimulatedCrashError
            return result

        with monkeypatch.context() as patch:
            patch.setattr(Store, "write", write_and_maybe_crash)
            try:
                return save()
            except SimulatedCrashError:
                yield n_writes


def test_release_is_replaced_atomically(spark, store, monkeypatch):
    def collect_scores(release):
        return release.score(
            create_small_df(spark, [("tv",), ("new",)], "plan string")
        ).collect()

    old = make_release(spark, 0.25)
    new = make_release(spark, 0.75)
    old.save(store)
    crashes = iter_interrupted_saves(monkeypatch, lambda: new.save(store))
    assert [collect_scores(Release.load(store)) for _ in crashes] == [
        collect_scores(old)
    ] * 4
    Release.load(store).save(store)
    assert collect_scores(Release.load(store)) == collect_scores(new)


def test_model_and_feature_order_are_replaced_atomically(store, monkeypatch):
    old = LogisticModel(("a", "b"), (1.0, 2.0), 0.0)
    new = LogisticModel(("b", "a"), (3.0, 4.0), 1.0)
    families.save_model(store, "Logistic", old)
    crashes = iter_interrupted_saves(
        monkeypatch, lambda: families.save_model(store, "Logistic", new)
    )
    assert [families.load_model(store, "Logistic") for _ in crashes] == [old] * 2
    assert families.load_model(store, "Logistic") == new
