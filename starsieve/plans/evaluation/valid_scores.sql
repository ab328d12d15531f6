-- Every logged score with a probability, once. Parquet statistics hide NaN, so it needs its own test.
SELECT DISTINCT * FROM prediction_log WHERE planet_probability BETWEEN 0 AND 1 AND NOT isnan(planet_probability)
