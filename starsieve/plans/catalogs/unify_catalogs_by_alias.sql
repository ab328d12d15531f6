WITH labels AS (
    -- include: label_catalog_rows
), toi AS (
    -- include: toi_with_numbers
), stacked AS (
    SELECT 'koi' AS dataset_source, source_row,
           koi_period AS orbital_period, koi_prad AS planet_radius, koi_teq AS equilibrium_temp,
           koi_duration AS transit_duration, koi_depth AS transit_depth, koi_impact AS impact_parameter,
           koi_insol AS insolation, koi_steff AS stellar_temp, koi_srad AS stellar_radius, koi_smass AS stellar_mass,
           koi_slogg AS stellar_logg, koi_smet AS stellar_metallicity, koi_kepmag AS kepler_mag, NULL AS tess_mag,
           NULL AS v_mag, NULL AS j_mag, NULL AS h_mag, NULL AS k_mag, koi_period_err1 AS period_err1,
           koi_period_err2 AS period_err2, koi_prad_err1 AS prad_err1, koi_prad_err2 AS prad_err2,
           koi_duration_err1 AS duration_err1, koi_duration_err2 AS duration_err2, koi_time0 AS time0,
           koi_time0bk AS time0bk, koi_eccen AS eccen, koi_longp AS longp, koi_model_snr AS model_snr,
           koi_steff_err1 AS steff_err1, koi_steff_err2 AS steff_err2, koi_slogg_err1 AS slogg_err1,
           koi_slogg_err2 AS slogg_err2, koi_srad_err1 AS srad_err1, koi_srad_err2 AS srad_err2
    FROM koi_catalog
    UNION ALL BY NAME
    SELECT 'toi' AS dataset_source, source_row,
           pl_orbper AS orbital_period, pl_rade AS planet_radius, pl_eqt AS equilibrium_temp,
           pl_trandurh AS transit_duration, pl_trandep AS transit_depth, pl_insol AS insolation,
           st_teff AS stellar_temp, st_rad AS stellar_radius, st_logg AS stellar_logg, st_tmag AS tess_mag
    FROM toi
    UNION ALL BY NAME
    SELECT 'k2' AS dataset_source, source_row,
           pl_orbper AS orbital_period, pl_rade AS planet_radius, pl_eqt AS equilibrium_temp,
           pl_trandep AS transit_depth, pl_imppar AS impact_parameter, pl_insol AS insolation,
           st_teff AS stellar_temp, st_rad AS stellar_radius, st_mass AS stellar_mass, st_logg AS stellar_logg,
           st_met AS stellar_metallicity, sy_kepmag AS kepler_mag, sy_vmag AS v_mag, sy_jmag AS j_mag,
           sy_hmag AS h_mag, sy_kmag AS k_mag
    FROM k2_catalog
)
SELECT dataset_source, source_row, binary_label,
       if(isfinite(COLUMNS(stacked.* EXCLUDE (dataset_source, source_row))),
          COLUMNS(stacked.* EXCLUDE (dataset_source, source_row)), NULL)
FROM stacked JOIN (SELECT dataset_source, source_row, keyword_label AS binary_label FROM labels)
USING (dataset_source, source_row) WHERE binary_label IS NOT NULL
