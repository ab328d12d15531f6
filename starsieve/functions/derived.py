"""Row-level features derived from measurements.

A formula is a function whose parameter names are its input columns, which lets `add_features` skip
formulas with missing inputs. Two names are special: `errors` is an array of the row's error features
and `features` is an array of all 51 features, both excluding missing values. Units are not converted.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsieve.domain.features import ERROR_FEATURES, FEATURES
from starsieve.functions.numbers import (
    array_from_sql,
    as_double_sql,
    finite_sql,
    flag,
    is_floating,
    finite_double_sql,
)

EPSILON = 1e-10
HABITABLE_TEMPERATURE = 260
SOLAR_CONSTANT = 1361
# Upper and lower errors mostly cancel; a mean this close to 0 is rounding noise.
NEGLIGIBLE_MEAN = 1e-11

COLUMN_GROUPS = {"errors": ERROR_FEATURES, "features": FEATURES}

Formulas = Mapping[str, Callable[..., Column]]


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.try_divide(numerator, denominator + EPSILON)


def _array_sum(values: Column, transform: Callable[[Column], Column]) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + transform(value))


def _mean_magnitude(errors: Column) -> Column:
    return F.try_divide(_array_sum(errors, F.abs), F.size(errors))


def _relative_spread(errors: Column) -> Column:
    count = F.size(errors)

    def compute_relative_std(total: Column) -> Column:
        mean = total / count
        stddev = F.sqrt(
            _array_sum(errors, lambda error: (error - mean) ** 2) / (count - 1)
        )
        return _safe_divide(
            stddev, F.when(F.abs(mean) <= NEGLIGIBLE_MEAN, 0.0).otherwise(mean)
        )

    return F.when(
        count > 1,
        F.aggregate(
            errors, F.lit(0.0), lambda acc, error: acc + error, compute_relative_std
        ),
    )


def _impact_parameter(distance_ratio: Column, inclination: Column) -> Column:
    return distance_ratio * F.cos(F.radians(inclination))


def _semi_major_axis_proxy(orbital_period: Column, stellar_mass: Column) -> Column:
    """Apply Kepler's third law without the constant factor. Return NaN for a negative input."""
    return orbital_period ** (2 / 3) * stellar_mass ** (1 / 3)


def _safe_log1p(value: Column) -> Column:
    return F.when(value < 0, 0.0).otherwise(F.log1p(value))


PHYSICS: Formulas = {
    "temp_ratio": lambda equilibrium_temp, stellar_temp: _safe_divide(
        equilibrium_temp, stellar_temp
    ),
    "radius_ratio_calc": lambda planet_radius, stellar_radius: _safe_divide(
        planet_radius, stellar_radius
    ),
    "period_duration_ratio": lambda orbital_period, transit_duration: _safe_divide(
        orbital_period, transit_duration
    ),
    "normalized_distance": lambda semi_major_axis, stellar_radius: _safe_divide(
        semi_major_axis, stellar_radius
    ),
    "depth_radius_consistency": lambda transit_depth, radius_ratio: _safe_divide(
        transit_depth, radius_ratio**2
    ),
    "stellar_density_proxy": lambda stellar_logg, stellar_radius: _safe_divide(
        stellar_logg, stellar_radius**2
    ),
    "impact_parameter": _impact_parameter,
    "signal_strength": lambda transit_depth, signal_to_noise: transit_depth
    * signal_to_noise,
    "avg_uncertainty": _mean_magnitude,
    "temp_habitability_score": lambda equilibrium_temp: (
        1 / (1 + F.abs(equilibrium_temp - HABITABLE_TEMPERATURE))
    ),
    "size_category_earth": lambda planet_radius: flag(planet_radius.between(0.5, 1.5)),
    "size_category_super": lambda planet_radius: flag(
        (planet_radius > 1.5) & (planet_radius <= 4)
    ),
    "size_category_neptune": lambda planet_radius: flag(planet_radius > 4),
    "insolation_earth_ratio": lambda insolation_flux: insolation_flux / SOLAR_CONSTANT,
}

PROXIES: Formulas = {
    "stellar_luminosity_proxy": lambda stellar_temp, stellar_radius: stellar_temp**4
    * stellar_radius**2,
    "semi_major_axis_proxy": _semi_major_axis_proxy,
    "depth_radius_ratio": lambda transit_depth, planet_radius: _safe_divide(
        transit_depth, planet_radius**2
    ),
    "temp_ratio": PHYSICS["temp_ratio"],
    "transit_fraction": lambda transit_duration, orbital_period: _safe_divide(
        transit_duration, orbital_period
    ),
    "radius_ratio": PHYSICS["radius_ratio_calc"],
    "insolation_per_radius": lambda insolation, planet_radius: _safe_divide(
        insolation, planet_radius**2
    ),
    "orbital_velocity_proxy": lambda orbital_period, stellar_mass: (
        _safe_divide(
            _semi_major_axis_proxy(orbital_period, stellar_mass), orbital_period
        )
    ),
    "log_orbital_period": lambda orbital_period: _safe_log1p(orbital_period),
    "log_planet_radius": lambda planet_radius: _safe_log1p(planet_radius),
    "log_stellar_temp": lambda stellar_temp: _safe_log1p(stellar_temp),
    "log_stellar_mass": lambda stellar_mass: _safe_log1p(stellar_mass),
    "v_j_color": lambda v_mag, j_mag: v_mag - j_mag,
    "j_k_color": lambda j_mag, k_mag: j_mag - k_mag,
}

SIGNAL_QUALITY: Formulas = {
    "transit_shape_score": lambda transit_depth, transit_duration, orbital_period: (
        _safe_divide(transit_depth * transit_duration, orbital_period)
    ),
    "transit_symmetry": lambda transit_duration, distance_ratio, inclination: (
        _safe_divide(
            transit_duration,
            2 * F.sqrt(1 - _impact_parameter(distance_ratio, inclination) ** 2),
        )
    ),
    "measurement_quality": lambda signal_to_noise, errors: _safe_divide(
        signal_to_noise, _mean_magnitude(errors)
    ),
    "relative_error_std": _relative_spread,
    "data_completeness": lambda features: F.size(features) / len(FEATURES),
    "has_critical_features": lambda orbital_period, transit_depth, planet_radius, stellar_temp: (
        flag(
            (orbital_period + transit_depth + planet_radius + stellar_temp).isNotNull()
        )
    ),
}


def _resolve_input(df: DataFrame, name: str) -> Column | None:
    """Resolve a formula parameter to a column of finite values, or None if `df` has no matching columns."""
    schema = df.schema
    if name not in COLUMN_GROUPS:
        return F.expr(finite_double_sql(schema[name])) if name in schema.names else None
    exprs = [
        as_double_sql(schema[col_name])
        for col_name in COLUMN_GROUPS[name]
        if col_name in schema.names
    ]
    return (
        F.filter(array_from_sql(exprs), lambda value: F.abs(value) < float("inf"))
        if exprs
        else None
    )


def add_features(df: DataFrame, formulas: Formulas) -> DataFrame:
    """Add every feature whose input columns exist. Non-finite inputs and results are treated as null."""
    params = {
        name: list(inspect.signature(formula).parameters)
        for name, formula in formulas.items()
    }
    inputs = {
        f"_{name}": _resolve_input(df, name)
        for name in sorted(set().union(*params.values()))
    }
    inputs = {name: value for name, value in inputs.items() if value is not None}
    new_cols = {
        name: formula(*(F.col(f"_{param}") for param in params[name]))
        for name, formula in formulas.items()
        if all(f"_{param}" in inputs for param in params[name])
    }
    out_df = df.withColumns(inputs).withColumns(new_cols).drop(*inputs)
    return out_df.withColumns(
        {
            name: F.expr(finite_sql(name))
            for name in new_cols
            if is_floating(out_df.schema[name])
        }
    )
