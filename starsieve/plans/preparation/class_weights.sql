SELECT signal_id, is_confirmed,
       count(*) OVER () / count(DISTINCT is_confirmed) OVER ()
           / count(*) OVER (PARTITION BY is_confirmed) AS class_weight,
       nullif(sum(1 - is_confirmed) OVER (), 0) / nullif(sum(is_confirmed) OVER (), 0) AS positive_weight
FROM training_signals
