WITH verdicts (dataset_source, reject_reason, rules) AS (
    SELECT 'koi', reject_reason, ['duplicate', 'disposition', 'koi_period', 'koi_prad', 'koi_teq', 'koi_sma'] FROM (
        -- include: koi_verdicts
    )
    UNION ALL SELECT 'toi', reject_reason, ['duplicate', 'disposition'] FROM (
        -- include: toi_verdicts
    )
    UNION ALL SELECT 'k2', reject_reason, ['duplicate', 'disposition'] FROM (
        -- include: k2_verdicts
    )
), steps AS (
    SELECT dataset_source, generate_subscripts(rules, 1)::INT AS step_no, unnest(rules) AS rule,
           coalesce(list_position(rules, reject_reason), len(rules) + 1) AS stopped_at
    FROM verdicts
)
SELECT dataset_source, step_no, rule, count(*) FILTER (stopped_at >= step_no) AS rows_before,
       count(*) FILTER (stopped_at = step_no) AS rejected_rows, count(*) FILTER (stopped_at > step_no) AS rows_after,
       100 * rows_after / count(*) AS retained_pct
FROM steps GROUP BY dataset_source, step_no, rule
