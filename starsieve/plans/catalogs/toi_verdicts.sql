-- The toi rows with their verdict and, if they are kept, their plausible measures.
SELECT source_row, toi,
       CASE WHEN source_row > min(source_row) OVER (PARTITION BY toi) THEN 'duplicate'
            WHEN NOT regexp_matches(coalesce(upper(tfopwg_disp), ''), 'CP|PC|FP|CONFIRMED|CANDIDATE|FALSE POSITIVE')
                THEN 'disposition' END AS reject_reason,
       if(reject_reason IS NULL AND pl_orbper > 0 AND pl_orbper < 10000, pl_orbper, NULL) AS pl_orbper,
       if(reject_reason IS NULL AND pl_rade > 0 AND pl_rade < 50, pl_rade, NULL) AS pl_rade,
       if(reject_reason IS NULL AND pl_eqt > 0 AND pl_eqt < 5000, pl_eqt, NULL) AS pl_eqt,
       if(reject_reason IS NULL AND pl_insol > 0 AND pl_insol < 10000, pl_insol, NULL) AS pl_insol,
       if(reject_reason IS NULL AND st_teff > 2000 AND st_teff < 10000, st_teff, NULL) AS st_teff,
       if(reject_reason IS NULL AND st_rad > 0 AND st_rad < 100, st_rad, NULL) AS st_rad
FROM (
    -- include: toi_with_numbers
)
