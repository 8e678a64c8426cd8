-- Play events: page exactly 'NextSong', all columns unchanged.
SELECT * FROM activity_log WHERE page = 'NextSong'
