-- Adverts against plays per ISO week (UTC) and level.
SELECT CAST(isoyear(make_timestamp(ts * 1000)) AS INTEGER) AS iso_year,
       CAST(weekofyear(make_timestamp(ts * 1000)) AS INTEGER) AS week,
       level,
       count(*) FILTER (WHERE page = 'Roll Advert') AS adverts,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT CASE WHEN page = 'NextSong' THEN userId END) AS listeners,
       CASE WHEN count(*) FILTER (WHERE page = 'NextSong') > 0
            THEN count(*) FILTER (WHERE page = 'Roll Advert')
                 / count(*) FILTER (WHERE page = 'NextSong') END AS adverts_per_play
FROM activity_log
WHERE ts IS NOT NULL
GROUP BY ALL
