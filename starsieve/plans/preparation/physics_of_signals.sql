-- The physics features of `signals`.
SELECT signal_id, if(isfinite(COLUMNS(* EXCLUDE (signal_id))), COLUMNS(* EXCLUDE (signal_id)), NULL)
FROM (
    SELECT signal_id,
           equilibrium_temp / (stellar_temp + 1e-10) AS temp_ratio,
           planet_radius / (stellar_radius + 1e-10) AS radius_ratio_calc,
           orbital_period / (transit_duration + 1e-10) AS period_duration_ratio,
           semi_major_axis / (stellar_radius + 1e-10) AS normalized_distance,
           transit_depth / (radius_ratio * radius_ratio + 1e-10) AS depth_radius_consistency,
           stellar_logg / (stellar_radius * stellar_radius + 1e-10) AS stellar_density_proxy,
           distance_ratio * cos(radians(inclination)) AS impact_parameter,
           transit_depth * signal_to_noise AS signal_strength,
           list_avg(list_transform(errors, lambda e: abs(e))) AS avg_uncertainty,
           1 / (1 + abs(equilibrium_temp - 260)) AS temp_habitability_score,
           if(planet_radius BETWEEN 0.5 AND 1.5, 1, 0) AS size_category_earth,
           if(planet_radius > 1.5 AND planet_radius <= 4, 1, 0) AS size_category_super,
           if(planet_radius > 4, 1, 0) AS size_category_neptune,
           insolation_flux / 1361 AS insolation_earth_ratio
    FROM (SELECT *, list_value(*COLUMNS('_err[12]$')) AS errors FROM signals)
)
