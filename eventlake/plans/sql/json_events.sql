-- JSON payloads decoded permissively: only one JSON object decodes; members
-- match by exact name; text fields take strings or the text of numbers; id
-- takes JSON integers only.
WITH e AS (SELECT *, CASE WHEN value IS NOT NULL THEN decode(value) END AS txt FROM json_envelopes),
d AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS doc FROM e)
SELECT
  CASE WHEN json_type(doc, '$.id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(doc, '$.id') AS BIGINT) END AS id,
  CASE WHEN json_type(doc, '$.name') = 'VARCHAR' THEN json_extract_string(doc, '$.name')
       WHEN json_type(doc, '$.name') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(doc, '$.name') AS VARCHAR) END AS name,
  CASE WHEN json_type(doc, '$.email') = 'VARCHAR' THEN json_extract_string(doc, '$.email')
       WHEN json_type(doc, '$.email') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(doc, '$.email') AS VARCHAR) END AS email,
  CASE WHEN json_type(doc, '$.created_at') = 'VARCHAR' THEN json_extract_string(doc, '$.created_at')
       WHEN json_type(doc, '$.created_at') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(doc, '$.created_at') AS VARCHAR) END AS created_at,
  "timestamp", "partition", "offset"
FROM d
