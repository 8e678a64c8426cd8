-- One row per userId among plays: attributes of the latest play, null lowest.
SELECT user_id, first_name, last_name, gender, level
FROM (
  SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level,
         row_number() OVER (PARTITION BY userId ORDER BY
           ts DESC NULLS LAST, sessionId DESC NULLS LAST, itemInSession DESC NULLS LAST,
           firstName DESC NULLS LAST, lastName DESC NULLS LAST, gender DESC NULLS LAST,
           level DESC NULLS LAST) AS rn
  FROM activity_log
  WHERE page = 'NextSong'
) r
WHERE rn = 1
