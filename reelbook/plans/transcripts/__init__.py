"""Jobs that build transcripts from captions and speech, and that search and summarize them."""
