-- uses: listener_slot_snapshots
SELECT slot_start, market, requested, item_no, response_id, track_name, artist, playcount
FROM listener_slot_snapshots JOIN listener_feed_tracks USING (response_id, market, requested)
