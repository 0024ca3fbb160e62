"""Schemas and key columns of the landed tables.

Any non-null `fetch_error`, including an empty string, indicates a failed fetch. Append-only tables
may contain exact duplicate rows, and referential integrity is not guaranteed.
"""

COLLECTION_KEY = ["source_type", "collection_key"]
TRACK_KEY = ["video_id", "lang_code"]
STREAM_KEY = ["video_id", "stream_no"]
VIDEO_KEY = ["video_id"]
REQUESTED_ENTRY_KEY = ["request_id", "item_no"]

# Lookup keys of the largest tables, and the secondary keys that identify rows within a lookup key.
LOOKUP_KEYS = {
    "collection_items": COLLECTION_KEY,
    "videos": VIDEO_KEY,
    "caption_tracks": VIDEO_KEY,
    "caption_cues": VIDEO_KEY,
    "media_streams": VIDEO_KEY,
    "audio": STREAM_KEY,
}
SECONDARY_KEYS = {
    "collection_items": ["item_no"],
    "caption_tracks": ["lang_code"],
    "caption_cues": ["lang_code", "cue_no"],
    "media_streams": ["stream_no"],
}

# The id breaks timestamp ties: the higher id is the later fetch or crawl.
FETCH_ORDER = ["fetched_at", "fetch_id"]
CRAWL_ORDER = ["crawled_at", "crawl_id"]

VIDEO_FIELDS = {
    "video_id": "string",
    "watch_url": "string",
    "title": "string",
    "author": "string",
    "length_s": "bigint",
    "view_count": "bigint",
    "fetch_error": "string",
}
VIDEO_KEY_FIELDS = ["video_id", "watch_url"]
_VIDEO_COLUMNS = ", ".join(f"{name} {dtype}" for name, dtype in VIDEO_FIELDS.items())

TABLES = {
    "url_requests": "request_id bigint, url string, requested_at timestamp, landed_at timestamp",
    "collection_items": (
        "source_type string, collection_key string, item_no bigint, video_id string"
    ),
    "videos": _VIDEO_COLUMNS,
    "caption_tracks": "video_id string, lang_code string, srt string, fetch_error string",
    "caption_cues": (
        "video_id string, lang_code string, cue_no bigint, start_ms bigint, end_ms bigint,"
        " text string"
    ),
    "media_streams": "video_id string, stream_no bigint, audio_only boolean, size_bytes bigint",
    "audio": "video_id string, stream_no bigint, content binary",
    "video_fetches": (
        f"fetch_id bigint, {_VIDEO_COLUMNS}, fetched_at timestamp, landed_at timestamp"
    ),
    "video_records": "record_id bigint, payload string",
    "collection_crawls": (
        "crawl_id bigint, source_type string, collection_key string, video_ids array<string>,"
        " fetch_error string, crawled_at timestamp, landed_at timestamp"
    ),
    "channel_aliases": "alias_key string, target_key string",
}

# Bucketing columns per table. Tables without a lookup key default to their first column, the id.
BUCKET_KEYS = {
    name: LOOKUP_KEYS.get(name, schema.split()[:1]) for name, schema in TABLES.items()
}
