-- The landed cues without repeated rows.
SELECT DISTINCT * FROM caption_cues
