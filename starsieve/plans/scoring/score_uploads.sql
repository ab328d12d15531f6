WITH signals AS (
    -- include: finite_uploads
), verdicts AS (
    -- include: best_model_verdicts
)
SELECT DISTINCT request_id, upload_id, verdicts.* EXCLUDE (signal_id)
FROM verdicts JOIN uploaded_signals ON request_id = signal_id
