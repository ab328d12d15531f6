WITH signals AS (
    -- include: finite_signals
), gathered AS (
    SELECT *, list_value(*COLUMNS('_err[12]$')) AS errors, list_value(*COLUMNS(* EXCLUDE (signal_id))) AS features,
           distance_ratio * cos(radians(inclination)) AS impact
    FROM signals
), derived AS (
    SELECT signal_id,
           transit_depth * transit_duration / (orbital_period + 1e-10) AS transit_shape_score,
           if(abs(impact) <= 1, transit_duration / (2 * sqrt(1 - impact * impact) + 1e-10), NULL) AS transit_symmetry,
           signal_to_noise / (list_avg(list_transform(errors, lambda e: abs(e))) + 1e-10) AS measurement_quality,
           list_stddev_samp(errors)
               / (if(abs(list_avg(errors)) <= 1e-11, 0, list_avg(errors)) + 1e-10) AS relative_error_std,
           list_count(features) / 51 AS data_completeness,
           (list_count([orbital_period, transit_depth, planet_radius, stellar_temp]) = 4)::INT AS has_critical_features
    FROM gathered
)
SELECT signal_id, if(isfinite(COLUMNS(* EXCLUDE (signal_id))), COLUMNS(* EXCLUDE (signal_id)), NULL) FROM derived
