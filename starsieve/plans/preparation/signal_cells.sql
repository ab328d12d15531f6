-- One row per training signal and feature; x is finite or null.
SELECT * FROM (
    -- include: finite_signals
) UNPIVOT INCLUDE NULLS (x FOR feature_name IN (COLUMNS(* EXCLUDE (signal_id))))
