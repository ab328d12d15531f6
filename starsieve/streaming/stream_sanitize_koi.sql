SELECT source_row, kepid, koi_disposition,
       if(isnan(koi_period), NULL, koi_period) AS koi_period, if(isnan(koi_prad), NULL, koi_prad) AS koi_prad,
       if(isnan(koi_teq), NULL, koi_teq) AS koi_teq, if(isnan(koi_sma), NULL, koi_sma) AS koi_sma
FROM (
    -- include: koi_verdicts
) WHERE reject_reason IS NULL
