WITH {{logs}}
SELECT * FROM logged_events
