-- uses: needs_transcription, resolve_transcript
SELECT video_id, outcome, transcript AS text
FROM needs_transcription JOIN resolve_transcript USING (video_id)
