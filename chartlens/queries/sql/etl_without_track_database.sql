WITH no_tracks AS (SELECT * FROM track_database WHERE false)
SELECT * FROM (WITH track_database AS (SELECT * FROM no_tracks) SELECT * FROM ($genre_kpis))
