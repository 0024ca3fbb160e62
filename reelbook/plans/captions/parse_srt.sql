WITH split AS (
    SELECT
        video_id,
        lang_code,
        regexp_split_to_array(regexp_replace(srt, '^\x{feff}', ''), '\r?\n') AS lines
    FROM caption_tracks
    WHERE srt IS NOT NULL AND fetch_error IS NULL
),
lines AS (
    SELECT *, line_no - row_number() OVER (PARTITION BY video_id, lang_code ORDER BY line_no) AS run
    FROM (
        SELECT video_id, lang_code, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM split
    )
    WHERE NOT regexp_full_match(line, '[ \t]*')
),
blocks AS (
    SELECT
        video_id,
        lang_code,
        row_number() OVER (PARTITION BY video_id, lang_code ORDER BY run) AS block_no,
        list(line ORDER BY line_no) AS lines
    FROM lines
    GROUP BY video_id, lang_code, run
),
checked AS (
    SELECT
        *,
        len(lines) > 1
            AND regexp_full_match(lines[1], '\d{1,18}')
            AND regexp_matches(lines[2], '^\d\d:\d\d:\d\d,\d{3} --> \d\d:\d\d:\d\d,\d{3}')
            AS is_valid,
        [TRY_CAST(field AS BIGINT) FOR field IN regexp_extract_all(lines[2][:29], '\d+')] AS t
    FROM blocks
)
SELECT
    video_id,
    lang_code,
    block_no,
    is_valid,
    CASE WHEN is_valid THEN lines[1]::BIGINT END AS cue_no,
    CASE WHEN is_valid THEN ((t[1] * 60 + t[2]) * 60 + t[3]) * 1000 + t[4] END AS start_ms,
    CASE WHEN is_valid THEN ((t[5] * 60 + t[6]) * 60 + t[7]) * 1000 + t[8] END AS end_ms,
    coalesce(array_to_string(if(is_valid, lines[3:], lines), E'\n'), '') AS text
FROM checked
