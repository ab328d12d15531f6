-- One row per measure of the koi rows in which all 17 are finite.
SELECT source_row, column_name, x
FROM koi_catalog UNPIVOT (x FOR column_name IN (
    koi_period, koi_sma, koi_incl, koi_teq, koi_depth, koi_time0, koi_duration, koi_prad, koi_ror, koi_dor,
    koi_steff, koi_slogg, koi_smass, koi_srad, koi_kmag, koi_model_snr, koi_eccen
))
WHERE isfinite(x) QUALIFY count(*) OVER (PARTITION BY source_row) = 17
