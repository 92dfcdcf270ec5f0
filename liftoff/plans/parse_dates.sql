SELECT launch_id, date_text, parsed AS "date",
  CASE WHEN date_text IS NULL OR regexp_replace(date_text, '^\s+|\s+$', '', 'g') = '' THEN 'blank'
       WHEN parsed IS NULL THEN 'unparseable' ELSE 'parsed' END AS status
FROM (
  SELECT launch_id, "date" AS date_text,
    CASE WHEN regexp_matches(regexp_replace("date", '^\s+|\s+$', '', 'g'),
         '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?$')
         THEN TRY_CAST(replace(regexp_replace("date", '^\s+|\s+$', '', 'g'), 'T', ' ') AS TIMESTAMP) END AS parsed
  FROM launches)
