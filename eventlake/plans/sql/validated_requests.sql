-- Each distinct request: valid when the body is one JSON object whose "name"
-- and "email" members are JSON strings; name and email decoded for valid rows.
WITH r AS (SELECT DISTINCT seq, body FROM registration_requests),
d AS (SELECT seq, CASE WHEN body IS NOT NULL AND json_valid(body) THEN body END AS doc FROM r),
v AS (
  SELECT seq, doc,
         coalesce(json_type(doc) = 'OBJECT' AND json_type(doc, '$.name') = 'VARCHAR'
                  AND json_type(doc, '$.email') = 'VARCHAR', false) AS valid
  FROM d)
SELECT seq, valid,
       CASE WHEN valid THEN json_extract_string(doc, '$.name') END AS name,
       CASE WHEN valid THEN json_extract_string(doc, '$.email') END AS email
FROM v
