WITH unified AS (
    -- include: unify_catalogs_by_alias
), derived AS (
    SELECT dataset_source, source_row,
           pow(stellar_temp, 4) * pow(stellar_radius, 2) AS stellar_luminosity_proxy,
           if(orbital_period >= 0 AND stellar_mass >= 0,
              pow(orbital_period, 2 / 3) * cbrt(stellar_mass), NULL) AS semi_major_axis_proxy,
           transit_depth / (pow(planet_radius, 2) + 1e-10) AS depth_radius_ratio,
           equilibrium_temp / (stellar_temp + 1e-10) AS temp_ratio,
           transit_duration / (orbital_period + 1e-10) AS transit_fraction,
           planet_radius / (stellar_radius + 1e-10) AS radius_ratio,
           insolation / (pow(planet_radius, 2) + 1e-10) AS insolation_per_radius,
           semi_major_axis_proxy / (orbital_period + 1e-10) AS orbital_velocity_proxy,
           ln(1 + if(orbital_period < 0, 0, orbital_period)) AS log_orbital_period,
           ln(1 + if(planet_radius < 0, 0, planet_radius)) AS log_planet_radius,
           ln(1 + if(stellar_temp < 0, 0, stellar_temp)) AS log_stellar_temp,
           ln(1 + if(stellar_mass < 0, 0, stellar_mass)) AS log_stellar_mass,
           v_mag - j_mag AS v_j_color, j_mag - k_mag AS j_k_color
    FROM unified
)
SELECT dataset_source, source_row,
       if(isfinite(COLUMNS(* EXCLUDE (dataset_source, source_row))),
          COLUMNS(* EXCLUDE (dataset_source, source_row)), NULL)
FROM derived
