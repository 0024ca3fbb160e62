WITH daily AS (
    SELECT video_id, (fetched_at AT TIME ZONE 'UTC')::DATE AS day, title, view_count
    FROM video_fetches
    WHERE fetch_error IS NULL AND view_count >= 0
    QUALIFY row_number() OVER (
        PARTITION BY video_id, day ORDER BY fetched_at DESC, fetch_id DESC
    ) = 1
),
gains AS (
    SELECT
        *,
        view_count - lag(view_count) OVER video AS gain,
        gain // (day - lag(day) OVER video) AS daily_gain
    FROM daily
    WINDOW video AS (PARTITION BY video_id ORDER BY day)
)
SELECT
    day,
    row_number() OVER (PARTITION BY day ORDER BY daily_gain DESC, video_id)::INTEGER AS place,
    * EXCLUDE (day)
FROM gains
WHERE daily_gain > 0
QUALIFY place <= 20
