-- uses: needs_transcription, pick_audio_stream
SELECT video_id, reason, stream_no, size_bytes, length_s
FROM needs_transcription JOIN videos USING (video_id) LEFT JOIN pick_audio_stream USING (video_id)
