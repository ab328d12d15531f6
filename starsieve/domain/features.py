"""Feature names and their mappings to catalogue columns."""

from __future__ import annotations

from collections.abc import Sequence

SOURCES = ("koi", "toi", "k2")
SOURCE_COL = "dataset_source"
LABEL_COL = "is_confirmed"
PROBABILITY_COL = "planet_probability"
SEED = 42

# Source columns (koi, toi, k2) for the 19 measures; None where a source has no such column.
MEASURE_COLUMNS = {
    "orbital_period": ("koi_period", "pl_orbper", "pl_orbper"),
    "semi_major_axis": ("koi_sma", None, "pl_orbsmax"),
    "inclination": ("koi_incl", None, "pl_orbincl"),
    "equilibrium_temp": ("koi_teq", "pl_eqt", "pl_eqt"),
    "transit_depth": ("koi_depth", "pl_trandep", "pl_trandep"),
    "transit_midpoint": ("koi_time0", "pl_tranmid", "pl_tranmid"),
    "transit_duration": ("koi_duration", "pl_trandurh", "pl_trandur"),
    "planet_radius": ("koi_prad", "pl_rade", "pl_rade"),
    "radius_ratio": ("koi_ror", None, "pl_ratror"),
    "distance_ratio": ("koi_dor", None, "pl_ratdor"),
    "stellar_temp": ("koi_steff", "st_teff", "st_teff"),
    "stellar_logg": ("koi_slogg", "st_logg", "st_logg"),
    "stellar_mass": ("koi_smass", None, "st_mass"),
    "stellar_radius": ("koi_srad", "st_rad", "st_rad"),
    "magnitude": ("koi_kmag", "st_tmag", "sy_kmag"),
    "signal_to_noise": ("koi_model_snr", None, None),
    "eccentricity": ("koi_eccen", None, None),
    "insolation_flux": (None, "pl_insol", None),
    "stellar_distance": (None, "st_dist", None),
}
MEASURES = tuple(MEASURE_COLUMNS)
MEASURES_WITHOUT_ERRORS = ("magnitude", "signal_to_noise", "insolation_flux")
# Error columns that exist in a catalogue but are not mapped to a feature.
UNUSED_ERRORS = {("toi", "equilibrium_temp")}


def _error_suffixes(measure: str) -> tuple[str, ...]:
    return () if measure in MEASURES_WITHOUT_ERRORS else ("err1", "err2")


# The 51 features: each measure followed by its upper and lower error, if it has them.
FEATURES = tuple(
    name
    for measure in MEASURES
    for name in (
        measure,
        *(f"{measure}_{suffix}" for suffix in _error_suffixes(measure)),
    )
)
ERROR_FEATURES = tuple(name for name in FEATURES if name not in MEASURES)

# The 35 alias features with their catalogue columns in order of preference.
ALIAS_FEATURES = {
    "orbital_period": ("koi_period", "pl_orbper"),
    "planet_radius": ("koi_prad", "pl_rade", "pl_radj"),
    "equilibrium_temp": ("koi_teq", "pl_eqt"),
    "transit_duration": ("koi_duration", "pl_trandurh"),
    "transit_depth": ("koi_depth", "pl_trandep"),
    "impact_parameter": ("koi_impact", "pl_imppar"),
    "insolation": ("koi_insol", "pl_insol"),
    "stellar_temp": ("koi_steff", "st_teff"),
    "stellar_radius": ("koi_srad", "st_rad"),
    "stellar_mass": ("koi_smass", "st_mass"),
    "stellar_logg": ("koi_slogg", "st_logg"),
    "stellar_metallicity": ("koi_smet", "st_met"),
    "kepler_mag": ("koi_kepmag", "sy_kepmag"),
    "tess_mag": ("st_tmag",),
    "v_mag": ("sy_vmag",),
    "j_mag": ("sy_jmag",),
    "h_mag": ("sy_hmag",),
    "k_mag": ("sy_kmag",),
} | {
    name: (f"koi_{name}",) for name in """
        period_err1 period_err2 prad_err1 prad_err2 duration_err1 duration_err2 time0 time0bk
        eccen longp model_snr steff_err1 steff_err2 slogg_err1 slogg_err2 srad_err1 srad_err2
    """.split()
}

# A feature describes the planet and its orbit if its name contains one of these keywords.
PLANETARY_KEYWORDS = (
    "planet orbital transit equilibrium semi_major inclination period duration".split()
)


def feature_columns(source: str) -> dict[str, str]:
    """Map each feature available in `source` to its catalogue column."""
    separator = "_" if source == "koi" else ""
    columns = {}
    for measure, source_columns in MEASURE_COLUMNS.items():
        if column := source_columns[SOURCES.index(source)]:
            columns[measure] = column
            if (source, measure) not in UNUSED_ERRORS:
                columns |= {
                    f"{measure}_{suffix}": f"{column}{separator}{suffix}"
                    for suffix in _error_suffixes(measure)
                }
    return columns


def is_error_feature(feature: str) -> bool:
    return "err" in feature


def get_planetary_features(features: Sequence[str]) -> list[str]:
    return [
        name
        for name in features
        if any(keyword in name for keyword in PLANETARY_KEYWORDS)
    ]
