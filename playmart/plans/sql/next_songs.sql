-- The ten songs that most often follow each song within a session.
WITH plays AS (
  SELECT DISTINCT userId, sessionId, ts, itemInSession, song, artist
  FROM activity_log
  WHERE page = 'NextSong' AND userId IS NOT NULL AND sessionId IS NOT NULL AND ts IS NOT NULL
    AND song IS NOT NULL AND artist IS NOT NULL
), followed AS (
  SELECT song, artist, lead(song) OVER w AS next_song, lead(artist) OVER w AS next_artist
  FROM plays
  WINDOW w AS (PARTITION BY userId, sessionId ORDER BY ts, itemInSession NULLS FIRST, song, artist)
), counts AS (
  SELECT song, artist, next_song, next_artist, count(*) AS follow_count
  FROM followed
  WHERE next_song IS NOT NULL AND (song <> next_song OR artist <> next_artist)
  GROUP BY ALL
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY song, artist
                                    ORDER BY follow_count DESC, next_song, next_artist) AS INTEGER) AS rank
  FROM counts
)
SELECT song, artist, rank, next_song, next_artist, follow_count FROM ranked WHERE rank <= 10
