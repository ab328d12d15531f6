WITH signals AS (
    -- include: finite_signals
), measures AS (
    SELECT COLUMNS(lambda name: name NOT LIKE '%err_') FROM signals
), filled AS (
    SELECT signal_id,
           coalesce(COLUMNS(* EXCLUDE (signal_id)), quantile_cont(COLUMNS(* EXCLUDE (signal_id)), 0.5) OVER (), 0)
    FROM measures
)
SELECT signal_id, x || flatten(list_transform(x, lambda a, i: list_transform(x[i:], lambda b: a * b))) AS terms
FROM (SELECT signal_id, list_value(*COLUMNS(* EXCLUDE (signal_id))) AS x FROM filled)
