"""The rule-based risk model as one Column expression.

Rules are data (:class:`BandRule`, :class:`LinearRule`, :class:`FlagRule`); the score
adds each rule's contribution as a double in rule order, divides by the normaliser
and caps at 1. A NULL or NaN input adds nothing. Levels come from the unrounded score.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BandRule:
    """First matching band wins; ``above`` bands use ``>``, otherwise ``<`` (both strict)."""

    feature: str
    bands: tuple[tuple[float, float], ...]
    above: bool


@dataclass(frozen=True)
class LinearRule:
    """Contribution ``value * weight``."""

    feature: str
    weight: float


@dataclass(frozen=True)
class FlagRule:
    """Contribution ``weight`` when the flag is true."""

    feature: str
    weight: float


# The vehicle risk model, in summation order: speed bands (km/h), obstacle-distance
# bands (m), pedestrians per head, siren flag, sensor missing rate.
VEHICLE_RISK_RULES = (
    BandRule("avg_speed_10s", ((60.0, 0.25), (40.0, 0.15)), above=True),
    BandRule("obstacle_distance_min", ((10.0, 0.4), (20.0, 0.25), (30.0, 0.1)), above=False),
    LinearRule("pedestrian_count", 0.15),
    FlagRule("siren_detected", 0.2),
    LinearRule("sensor_missing_rate", 0.3),
)
RISK_NORMALISER = 1.5
# Level thresholds on the unrounded score.
HIGH_AT = 0.7
MEDIUM_AT = 0.4

# Values used when a feature is missing at serving time.
SERVING_DEFAULTS = {
    "avg_speed_10s": 0.0,
    "obstacle_distance_min": 100.0,
    "pedestrian_count": 0,
    "siren_detected": False,
    "sensor_missing_rate": 0.0,
}


def _usable(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x.cast("double"))


def _contribution(rule, cols: dict[str, Column]) -> Column:
    x = cols[rule.feature]
    zero = F.lit(0.0)
    if isinstance(rule, BandRule):
        xd = x.cast("double")
        expr = None
        for threshold, weight in rule.bands:
            cond = (xd > F.lit(threshold)) if rule.above else (xd < F.lit(threshold))
            expr = F.when(cond, F.lit(weight)) if expr is None else expr.when(cond, F.lit(weight))
        return F.when(_usable(x), expr.otherwise(zero)).otherwise(zero)
    if isinstance(rule, LinearRule):
        xd = x.cast("double")
        return F.when(_usable(x), xd * F.lit(rule.weight)).otherwise(zero)
    if isinstance(rule, FlagRule):
        return F.when(F.coalesce(x.cast("boolean"), F.lit(False)), F.lit(rule.weight)).otherwise(zero)
    raise TypeError(f"unknown rule {rule!r}")


def risk_score(cols: dict[str, Column], rules=VEHICLE_RISK_RULES, normaliser: float = RISK_NORMALISER) -> Column:
    """Unrounded risk score in [0, 1] from the rule inputs named in ``cols``."""
    total = F.lit(0.0)
    for rule in rules:
        total = total + _contribution(rule, cols)
    return F.least(F.lit(1.0), total / F.lit(float(normaliser)))


def risk_level(score: Column) -> Column:
    """'HIGH', 'MEDIUM' or 'LOW' from an unrounded score."""
    return (
        F.when(score >= F.lit(HIGH_AT), F.lit("HIGH"))
        .when(score >= F.lit(MEDIUM_AT), F.lit("MEDIUM"))
        .when(score.isNotNull(), F.lit("LOW"))
    )


def risk_inputs(df, names=("avg_speed_10s", "obstacle_distance_min", "pedestrian_count", "siren_detected", "sensor_missing_rate")) -> dict[str, Column]:
    """Map rule features to columns of ``df``; absent columns read as NULL."""
    return {n: (F.col(n) if n in df.columns else F.lit(None)) for n in names}
