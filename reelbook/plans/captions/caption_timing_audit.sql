-- uses: cues
WITH faults AS (
    SELECT
        video_id,
        lang_code,
        count(*) AS n_cues,
        count(*) FILTER (end_ms <= start_ms) AS n_bad_spans,
        count(*) FILTER (cue_no > previous.cue_no + 1) AS n_number_gaps,
        count(*) FILTER (start_ms < previous.start_ms) AS n_backward,
        count(*) FILTER (start_ms < previous.end_ms) AS n_overlaps
    FROM (
        SELECT *, lag(cues) OVER (PARTITION BY video_id, lang_code ORDER BY cue_no) AS previous
        FROM cues
    )
    GROUP BY ALL
),
edges AS (
    SELECT video_id, lang_code, unnest([start_ms, end_ms]) AS ms, unnest([1, -1]) AS step
    FROM cues
    WHERE start_ms < end_ms
),
stretches AS (
    SELECT
        video_id,
        lang_code,
        sum(step) OVER track AS on_screen,
        lead(ms) OVER track - ms AS length
    FROM edges
    WINDOW track AS (PARTITION BY video_id, lang_code ORDER BY ms)
)
SELECT faults.*, coalesce(sum(length) FILTER (on_screen > 0), 0)::BIGINT AS covered_ms
FROM faults LEFT JOIN stretches USING (video_id, lang_code)
GROUP BY ALL
