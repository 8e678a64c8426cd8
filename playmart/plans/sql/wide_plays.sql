-- The fact joined to all four dimensions, clashing dimension columns renamed.
SELECT timezone('UTC', sp.start_time) AS start_time, sp.user_id, sp.level, sp.session_id, sp.location, sp.user_agent,
       sp.song_id, sp.artist_id, sp.songplay_id,
       u.first_name, u.last_name, u.gender, u.level AS level_user,
       s.title, s.artist_id AS artist_id_song, s.year, s.duration,
       a.name, a.location AS location_artist, a.latitude, a.longitude,
       t.hour, t.day, t.week, t.month, t.year AS year_time, t.weekday,
       CAST(timezone('UTC', sp.start_time) AS DATE) AS play_day,
       s.title || ' — ' || a.name AS track
FROM wh_songplays sp
JOIN wh_users u ON sp.user_id = u.user_id
JOIN wh_songs s ON sp.song_id = s.song_id
JOIN wh_artists a ON sp.artist_id = a.artist_id
JOIN wh_time t ON sp.start_time = t.start_time
