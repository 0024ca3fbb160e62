"""Jobs that ingest, validate, update and profile the stored videos and collections."""
