-- The valid request with the smallest seq per email, unless the email is stored.
WITH validated AS (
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
),
mark AS (SELECT coalesce(max(id), 0) AS top FROM user_accounts),
ids AS (
  SELECT v.seq, v.name, v.email, mark.top + row_number() OVER (ORDER BY v.seq) AS id
  FROM validated v, mark WHERE v.valid),
firsts AS (
  SELECT email, min(seq) AS seq FROM ids GROUP BY email),
accepted AS (
  SELECT i.* FROM ids i JOIN firsts f ON i.seq = f.seq
  WHERE NOT EXISTS (SELECT 1 FROM user_accounts u WHERE u.email = i.email))
SELECT seq, name, email FROM accepted
