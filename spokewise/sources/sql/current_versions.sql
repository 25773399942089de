-- The newest message of each record in the feed.
SELECT *
FROM trip_feed
WHERE record_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY received_at DESC, message_id DESC) = 1
