-- uses: entries, cues
SELECT rule, video_id, count(*) AS n_rows
FROM (
    SELECT 'entry_without_video' AS rule, video_id FROM entries ANTI JOIN videos USING (video_id)
    UNION ALL
    SELECT 'track_without_video', video_id FROM caption_tracks ANTI JOIN videos USING (video_id)
    UNION ALL
    SELECT 'cue_without_track', video_id
    FROM cues ANTI JOIN caption_tracks USING (video_id, lang_code)
    UNION ALL
    SELECT 'track_without_text', video_id
    FROM caption_tracks ANTI JOIN cues USING (video_id, lang_code)
    WHERE fetch_error IS NULL AND srt IS NULL
    UNION ALL
    SELECT 'audio_without_stream', video_id
    FROM audio ANTI JOIN (FROM media_streams WHERE audio_only) USING (video_id, stream_no)
    UNION ALL
    SELECT 'video_without_streams', video_id
    FROM videos ANTI JOIN media_streams USING (video_id)
    WHERE fetch_error IS NULL
    UNION ALL
    SELECT 'negative_number', video_id FROM videos WHERE length_s < 0 OR view_count < 0
)
GROUP BY ALL
