-- uses: drop_failed, possible_transcripts
SELECT video_id, Summary FROM drop_failed JOIN possible_transcripts USING (video_id)
