WITH uploads AS (
    -- include: finite_uploads
), signals AS (
    SELECT * REPLACE (
        if(orbital_period > 0 AND orbital_period < 10000, orbital_period, NULL) AS orbital_period,
        if(planet_radius > 0 AND planet_radius < 50, planet_radius, NULL) AS planet_radius,
        if(equilibrium_temp > 0 AND equilibrium_temp < 5000, equilibrium_temp, NULL) AS equilibrium_temp,
        if(insolation_flux > 0 AND insolation_flux < 10000, insolation_flux, NULL) AS insolation_flux,
        if(stellar_temp > 2000 AND stellar_temp < 10000, stellar_temp, NULL) AS stellar_temp,
        if(stellar_radius > 0 AND stellar_radius < 100, stellar_radius, NULL) AS stellar_radius,
        if(stellar_mass > 0 AND stellar_mass < 10, stellar_mass, NULL) AS stellar_mass
    ) FROM uploads
), verdicts AS (
    -- include: best_model_verdicts
), sent AS (
    SELECT signal_id, list_count(list_value(*COLUMNS(* EXCLUDE (signal_id)))) AS cells FROM uploads
), kept AS (
    SELECT signal_id, list_count(list_value(*COLUMNS(* EXCLUDE (signal_id)))) AS cells FROM signals
)
SELECT DISTINCT request_id, sent_at, (sent.cells - kept.cells)::INT AS blanked_values, verdicts.* EXCLUDE (signal_id)
FROM verdicts JOIN sent USING (signal_id) JOIN kept USING (signal_id) JOIN uploaded_signals ON request_id = signal_id
