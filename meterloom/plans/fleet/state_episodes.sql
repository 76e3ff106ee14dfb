-- uses: placed_feed
SELECT device_id, row_number() OVER device AS episode_no, state, lag(state) OVER device AS previous_state,
       started_at, lead(started_at) OVER device AS ended_at, reading_count
FROM (
    SELECT device_id, state, min(place) AS first_place, min(ts) AS started_at, count(*) AS reading_count
    FROM (SELECT *, place - row_number() OVER (PARTITION BY device_id, state ORDER BY place) AS island FROM placed_feed)
    GROUP BY device_id, state, island
)
WINDOW device AS (PARTITION BY device_id ORDER BY first_place)
