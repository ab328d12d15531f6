-- The training signals' 51 features, with null for values that are not finite.
SELECT signal_id, if(isfinite(COLUMNS(* EXCLUDE (signal_id))), COLUMNS(* EXCLUDE (signal_id)), NULL)
FROM (SELECT * EXCLUDE (star_id, dataset_source, is_confirmed) FROM training_signals)
