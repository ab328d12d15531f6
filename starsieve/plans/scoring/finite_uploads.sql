-- Every uploaded request once, with null for values that are not finite.
SELECT DISTINCT request_id AS signal_id,
       if(isfinite(COLUMNS(* EXCLUDE (request_id))), COLUMNS(* EXCLUDE (request_id)), NULL)
FROM (SELECT * EXCLUDE (upload_id, object_name, sent_at) FROM uploaded_signals)
