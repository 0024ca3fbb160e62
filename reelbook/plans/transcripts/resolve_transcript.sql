-- uses: drop_failed, possible_transcripts
SELECT video_id, outcome, transcript FROM drop_failed JOIN possible_transcripts USING (video_id)
