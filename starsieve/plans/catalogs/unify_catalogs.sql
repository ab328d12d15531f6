WITH labels AS (
    -- include: label_catalog_rows
), toi AS (
    -- include: toi_with_numbers
), stacked AS (
    SELECT 'koi' AS dataset_source, source_row,
           koi_period AS orbital_period, koi_period_err1 AS orbital_period_err1,
           koi_period_err2 AS orbital_period_err2, koi_sma AS semi_major_axis, koi_sma_err1 AS semi_major_axis_err1,
           koi_sma_err2 AS semi_major_axis_err2, koi_incl AS inclination, koi_incl_err1 AS inclination_err1,
           koi_incl_err2 AS inclination_err2, koi_teq AS equilibrium_temp, koi_teq_err1 AS equilibrium_temp_err1,
           koi_teq_err2 AS equilibrium_temp_err2, koi_depth AS transit_depth, koi_depth_err1 AS transit_depth_err1,
           koi_depth_err2 AS transit_depth_err2, koi_time0 AS transit_midpoint,
           koi_time0_err1 AS transit_midpoint_err1, koi_time0_err2 AS transit_midpoint_err2,
           koi_duration AS transit_duration, koi_duration_err1 AS transit_duration_err1,
           koi_duration_err2 AS transit_duration_err2, koi_prad AS planet_radius, koi_prad_err1 AS planet_radius_err1,
           koi_prad_err2 AS planet_radius_err2, koi_ror AS radius_ratio, koi_ror_err1 AS radius_ratio_err1,
           koi_ror_err2 AS radius_ratio_err2, koi_dor AS distance_ratio, koi_dor_err1 AS distance_ratio_err1,
           koi_dor_err2 AS distance_ratio_err2, koi_steff AS stellar_temp, koi_steff_err1 AS stellar_temp_err1,
           koi_steff_err2 AS stellar_temp_err2, koi_slogg AS stellar_logg, koi_slogg_err1 AS stellar_logg_err1,
           koi_slogg_err2 AS stellar_logg_err2, koi_smass AS stellar_mass, koi_smass_err1 AS stellar_mass_err1,
           koi_smass_err2 AS stellar_mass_err2, koi_srad AS stellar_radius, koi_srad_err1 AS stellar_radius_err1,
           koi_srad_err2 AS stellar_radius_err2, koi_kmag AS magnitude, koi_model_snr AS signal_to_noise,
           koi_eccen AS eccentricity, koi_eccen_err1 AS eccentricity_err1, koi_eccen_err2 AS eccentricity_err2
    FROM koi_catalog
    UNION ALL BY NAME
    SELECT 'toi' AS dataset_source, source_row,
           pl_orbper AS orbital_period, pl_orbpererr1 AS orbital_period_err1, pl_orbpererr2 AS orbital_period_err2,
           pl_eqt AS equilibrium_temp, pl_trandep AS transit_depth, pl_trandeperr1 AS transit_depth_err1,
           pl_trandeperr2 AS transit_depth_err2, pl_tranmid AS transit_midpoint,
           pl_tranmiderr1 AS transit_midpoint_err1, pl_tranmiderr2 AS transit_midpoint_err2,
           pl_trandurh AS transit_duration, pl_trandurherr1 AS transit_duration_err1,
           pl_trandurherr2 AS transit_duration_err2, pl_rade AS planet_radius, pl_radeerr1 AS planet_radius_err1,
           pl_radeerr2 AS planet_radius_err2, st_teff AS stellar_temp, st_tefferr1 AS stellar_temp_err1,
           st_tefferr2 AS stellar_temp_err2, st_logg AS stellar_logg, st_loggerr1 AS stellar_logg_err1,
           st_loggerr2 AS stellar_logg_err2, st_rad AS stellar_radius, st_raderr1 AS stellar_radius_err1,
           st_raderr2 AS stellar_radius_err2, st_tmag AS magnitude, pl_insol AS insolation_flux,
           st_dist AS stellar_distance, st_disterr1 AS stellar_distance_err1, st_disterr2 AS stellar_distance_err2
    FROM toi
    UNION ALL BY NAME
    SELECT 'k2' AS dataset_source, source_row,
           pl_orbper AS orbital_period, pl_orbpererr1 AS orbital_period_err1, pl_orbpererr2 AS orbital_period_err2,
           pl_orbsmax AS semi_major_axis, pl_orbsmaxerr1 AS semi_major_axis_err1,
           pl_orbsmaxerr2 AS semi_major_axis_err2, pl_orbincl AS inclination, pl_orbinclerr1 AS inclination_err1,
           pl_orbinclerr2 AS inclination_err2, pl_eqt AS equilibrium_temp, pl_eqterr1 AS equilibrium_temp_err1,
           pl_eqterr2 AS equilibrium_temp_err2, pl_trandep AS transit_depth, pl_trandeperr1 AS transit_depth_err1,
           pl_trandeperr2 AS transit_depth_err2, pl_tranmid AS transit_midpoint,
           pl_tranmiderr1 AS transit_midpoint_err1, pl_tranmiderr2 AS transit_midpoint_err2,
           pl_trandur AS transit_duration, pl_trandurerr1 AS transit_duration_err1,
           pl_trandurerr2 AS transit_duration_err2, pl_rade AS planet_radius, pl_radeerr1 AS planet_radius_err1,
           pl_radeerr2 AS planet_radius_err2, pl_ratror AS radius_ratio, pl_ratrorerr1 AS radius_ratio_err1,
           pl_ratrorerr2 AS radius_ratio_err2, pl_ratdor AS distance_ratio, pl_ratdorerr1 AS distance_ratio_err1,
           pl_ratdorerr2 AS distance_ratio_err2, st_teff AS stellar_temp, st_tefferr1 AS stellar_temp_err1,
           st_tefferr2 AS stellar_temp_err2, st_logg AS stellar_logg, st_loggerr1 AS stellar_logg_err1,
           st_loggerr2 AS stellar_logg_err2, st_mass AS stellar_mass, st_masserr1 AS stellar_mass_err1,
           st_masserr2 AS stellar_mass_err2, st_rad AS stellar_radius, st_raderr1 AS stellar_radius_err1,
           st_raderr2 AS stellar_radius_err2, sy_kmag AS magnitude
    FROM k2_catalog
)
SELECT dataset_source, source_row, is_confirmed,
       if(isfinite(COLUMNS(stacked.* EXCLUDE (dataset_source, source_row))),
          COLUMNS(stacked.* EXCLUDE (dataset_source, source_row)), NULL)
FROM stacked JOIN (SELECT dataset_source, source_row, certain_label AS is_confirmed FROM labels)
USING (dataset_source, source_row) WHERE is_confirmed IS NOT NULL
