-- The k2 rows with their verdict and, if they are kept, their plausible measures. Holds for an export
-- whose names and dispositions carry no markup.
SELECT source_row, pl_name,
       CASE WHEN source_row > min(source_row) OVER (PARTITION BY pl_name) THEN 'duplicate'
            WHEN NOT regexp_matches(coalesce(upper(disposition), ''), 'CONFIRMED|CANDIDATE|CP|K2-|FALSE POSITIVE|FP')
                THEN 'disposition' END AS reject_reason,
       if(reject_reason IS NULL AND pl_orbper > 0 AND pl_orbper < 10000, pl_orbper, NULL) AS pl_orbper,
       if(reject_reason IS NULL AND pl_rade > 0 AND pl_rade < 50, pl_rade, NULL) AS pl_rade,
       if(reject_reason IS NULL AND pl_eqt > 0 AND pl_eqt < 5000, pl_eqt, NULL) AS pl_eqt
FROM k2_catalog
