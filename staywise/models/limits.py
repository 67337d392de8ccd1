"""Hyperparameter constraints, validated before any data is read."""

from collections.abc import Callable, Mapping
from math import inf
from numbers import Integral, Real
from typing import Any, NamedTuple

from staywise.models.trees import MAX_NODES

# Deeper trees need too many histograms at once per level, and a bin index must fit in one byte.
MAX_DEPTH = 12
MAX_BINS = 256


class _Constraint(NamedTuple):
    description: str
    holds: Callable[[Any], bool]


def _int_between(min_value: int, max_value: float = inf) -> _Constraint:
    description = f"a whole number from {min_value}" + (
        f" to {max_value}" if max_value < inf else ""
    )
    return _Constraint(
        description, lambda x: isinstance(x, Integral) and min_value <= x <= max_value
    )


def _one_of(*choices: Any) -> _Constraint:
    return _Constraint(" or ".join(map(repr, choices)), lambda x: x in choices)


_POSITIVE = _Constraint("positive", lambda x: isinstance(x, Real) and 0 < x < inf)
_NON_NEGATIVE = _Constraint("0 or more", lambda x: isinstance(x, Real) and x >= 0)

_CONSTRAINTS = {
    "C": _POSITIVE,
    "class_weight": _one_of(None, "balanced"),
    "gamma": _NON_NEGATIVE,
    "learning_rate": _POSITIVE,
    "max_bins": _int_between(2, MAX_BINS),
    "max_depth": _int_between(1, MAX_DEPTH),
    "max_features": _int_between(1),
    "max_iter": _int_between(0),
    "min_child_weight": _NON_NEGATIVE,
    "min_samples_leaf": _int_between(0),
    "min_samples_split": _int_between(0),
    "n_estimators": _int_between(1),
    "n_frequencies": _int_between(1),
    "penalty": _one_of("l2"),
    "reg_alpha": _NON_NEGATIVE,
    "reg_lambda": _NON_NEGATIVE,
    "seed": _int_between(0),
    "subsample": _Constraint(
        "above 0 and at most 1", lambda x: _POSITIVE.holds(x) and x <= 1
    ),
    "tol": _NON_NEGATIVE,
}


def validate_values(values: Mapping[str, Any]) -> None:
    """Raise ``ValueError`` for the first value that violates its constraint."""
    for name, value in values.items():
        if not _CONSTRAINTS[name].holds(value):
            raise ValueError(
                f"{name} must be {_CONSTRAINTS[name].description}, not {value!r}"
            )


def validate_settings(settings: NamedTuple) -> None:
    """Validate non-default settings and reject tree ensembles that could exceed ``MAX_NODES``."""
    values = settings._asdict()
    defaults = settings._field_defaults
    validate_values(
        {name: value for name, value in values.items() if value is not defaults[name]}
    )
    if "max_depth" in values:
        n_nodes = settings.n_estimators * (2 ** (settings.max_depth + 1) - 1)
        if n_nodes > MAX_NODES:
            raise ValueError(
                f"{settings.n_estimators:,} trees of depth {settings.max_depth} can have "
                f"{n_nodes:,} nodes, but a model may have {MAX_NODES:,} at most"
            )
