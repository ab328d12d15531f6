-- The koi rows with the first rule that each of them breaks.
SELECT *,
       CASE WHEN source_row > min(source_row) OVER (PARTITION BY kepid) THEN 'duplicate'
            WHEN coalesce(upper(koi_disposition), '') NOT IN ('CONFIRMED', 'CANDIDATE', 'FALSE POSITIVE')
                THEN 'disposition'
            WHEN NOT isnan(koi_period) AND koi_period NOT BETWEEN 0 AND 10000 THEN 'koi_period'
            WHEN NOT isnan(koi_prad) AND koi_prad NOT BETWEEN 0 AND 50 THEN 'koi_prad'
            WHEN NOT isnan(koi_teq) AND koi_teq NOT BETWEEN 0 AND 5000 THEN 'koi_teq'
            WHEN NOT isnan(koi_sma) AND koi_sma NOT BETWEEN 0 AND 100 THEN 'koi_sma' END AS reject_reason
FROM koi_catalog
