"""Generate small random tables dense in edge cases: ties, gaps, duplicates, nulls, cycles and
malformed text. All data here, including the corrupted text, is synthetic."""

from random import Random

from tests.tables import SITE, at

VIDEO_IDS = [f"{first}{second}" for first in "_-aAz" for second in "0123456"]
PLAYLISTS = [
    "PLq7Vn2xArchive0Tz",
    "P%41",
    "pl é",
    "@both",
    *(f"P{n}" for n in range(14)),
]
CHANNELS = ["@velomirwire", "@both", "c/x y", "user/u", "channel/UC1"]
FORMER_CHANNELS = [f"@old{n}" for n in range(24)]
COLLECTIONS = [
    *(("Playlist", key) for key in PLAYLISTS),
    *(("Channel", key) for key in CHANNELS),
]

TITLES = [None, "", " padded ", 'a "b", c\\', "two\r\nlines", "é", "e\u0301", "#1 🎬"]
ERRORS = [None] * 7 + ["", "gone"]
TEXT_FRAGMENTS = [
    *[
        "belora",
        "Tamiku",
        "SOVERIN!",
        "belora tamiku soverin",
        "belora, tamiku",
        "mirado",
    ]
    * 2,
    *["kenuva", "Đêm", "e\u0301t", "日本語", "it's", "[Music]", "&amp;", "\ufeff"],
    *["<", "<", ">", "<>", "<i>", "</i>", "<b>42</b>", "12", "١٢"],
    *["\n", "\n", "\r\n", "\r", "\u00a0", "\u2028", "\x1f", "\u200b", "\t"],
    *["00:00:01,000 --> 00:00:02,000", "00:00:01.000 --> 00:00:02.000"],
]
SRT_LINES = [
    "",
    "",
    " \t",
    "\r",
    "7",
    "07\n00:00:01,500 --> 99:99:00,000 X1:4",
    "1" * 19,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every landing table. Only the tables' key constraints are guaranteed."""
    rng = Random(seed)
    tracks, cues = _generate_captions(rng)
    streams, audio = _generate_media(rng)
    fetches = [
        (
            n,
            *_generate_video(rng, rng.choice(VIDEO_IDS[:2] * 8 + VIDEO_IDS)),
            _random_timestamp(rng),
            _random_timestamp(rng),
        )
        for n in range(-5, 200)
    ]
    return {
        "url_requests": _shuffle_with_duplicates(rng, _generate_requests(rng)),
        "collection_items": _shuffle_with_duplicates(rng, _generate_entries(rng)),
        "videos": [_generate_video(rng, video_id) for video_id in VIDEO_IDS[:-4]],
        "caption_tracks": tracks,
        "caption_cues": _shuffle_with_duplicates(rng, cues),
        "media_streams": streams,
        "audio": audio,
        "video_fetches": _shuffle_with_duplicates(rng, fetches),
        "collection_crawls": _shuffle_with_duplicates(rng, _crawls(rng)),
        "channel_aliases": _generate_aliases(),
    }


def _shuffle_with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    return rng.sample(rows, len(rows))


def _random_timestamp(rng):
    return at(rng.randrange(5) * 1440 + rng.randrange(-3, 4) * 30)


def _random_text(rng, max_fragments):
    fragments = rng.choices(TEXT_FRAGMENTS, k=rng.randrange(max_fragments + 1))
    return "".join(fragment + rng.choice(["", " ", " "]) for fragment in fragments)


def _generate_video(rng, video_id):
    return (
        video_id,
        f"{SITE}/watch?v={video_id}",
        rng.choice(TITLES),
        rng.choice([None, "", "Ann", "ann"]),
        rng.choice([None, -1, 0, 59, 60, 60, 3600, 3661, 20_000, 90_000]),
        rng.choice([None, -1234, 0, 999, 999, 1000, 1001, 5000, 2**40, 2**53 + 1]),
        rng.choice(ERRORS),
    )


def _generate_requests(rng):
    urls = [
        None,
        "",
        "other.test/playlist?list=P0",
        f"{SITE}/@",
        f"{SITE}/@both/playlists",
    ]
    for key in [*PLAYLISTS, *PLAYLISTS[:1] * 9, "unknown"]:
        prefixes = [
            f"{SITE}/play\tlist?list=",
            "vid.example/a0?list=&%6Cist=",
            f" {SITE}/c/x?a&list=",
        ]
        urls.append(
            rng.choice(prefixes)
            + key
            + rng.choice(["", "&list=P1", "#list=P1", "\r\n"])
        )
    for key in CHANNELS * 3 + FORMER_CHANNELS:
        urls.append(
            f"{SITE}/{key}"
            + rng.choice(["", "/videos", ";tab=1", "?list=", "#?list=P1"])
        )
    for video_id in VIDEO_IDS:
        prefixes = [
            f"{SITE}/watch?v=&%76=",
            f"{SITE}/a0?v=",
            "vid.example/",
            "http://[vid.example/x/",
        ]
        urls.append(rng.choice(prefixes) + video_id + rng.choice(["", "", "//", "#t"]))
    return [
        (n, url, _random_timestamp(rng), _random_timestamp(rng))
        for n, url in enumerate(urls, -3)
    ]


def _generate_entries(rng):
    rows, videos = [], []
    for collection in COLLECTIONS:
        if not videos or rng.random() < 0.4:
            videos = rng.choices(VIDEO_IDS, k=rng.choice([2, 5, 9]) if videos else 30)
        elif rng.random() < 0.6:
            videos = videos[1:] + rng.choices(VIDEO_IDS, k=2)
        positions = sorted(rng.sample(range(-8, 40), len(videos)))
        rows += [(*collection, *entry) for entry in zip(positions, videos, strict=True)]
    return rows


def _generate_captions(rng):
    tracks, cues = [], []
    for video_id in VIDEO_IDS:
        languages = rng.sample(
            ["en", "vi", "a.en", "a.vi", "fr", "EN"], rng.randrange(4)
        )
        for language in ["en", "vi"] if video_id.endswith("0") else languages:
            lines = (
                rng.choice([*SRT_LINES, _random_text(rng, 4), _random_text(rng, 4)])
                for _ in range(25)
            )
            srt = rng.choice(["", "\ufeff"]) + rng.choice(["\n", "\r\n"]).join(lines)
            if rng.random() < 0.9:
                stored_srt = rng.choice([None] * 6 + [srt] * 3 + ["", "<i></i>"])
                tracks.append((video_id, language, stored_srt, rng.choice(ERRORS)))
            for cue_no in rng.sample(range(-2, 45), rng.choice([0, 1, 6, 20, 40])):
                start = rng.choice([0] * 8 + [-20_000, 290_000, 359_990_000])
                start += rng.randrange(40) * 1000
                end = start + rng.choice(
                    [-1000, 0, 1000, 2000, 2000, 5000, 70_000, 10**10]
                )
                text = rng.choice([None, *[_random_text(rng, 4)] * 9])
                cues.append((video_id, language, cue_no, start, end, text))
    return tracks, cues


def _generate_media(rng):
    streams, audio = [], []
    for video_id in VIDEO_IDS:
        for stream_no in rng.sample(range(-1, 3), rng.choice([0, 2, 3, 3])):
            streams.append(
                (video_id, stream_no, rng.random() < 0.7, rng.choice([None, 5, 900]))
            )
        for stream_no in rng.sample(range(-1, 3), rng.choice([2, 4, 4])):
            speech = _random_text(rng, 50).replace(" ", "\0\0").encode()
            content = rng.choice([None, b"", b"\0", b"ok\xff", *[speech] * 8])
            audio.append((video_id, stream_no, content))
    return streams, audio


def _crawls(rng):
    rows = []
    for crawl_id in range(-2, 50):
        collection = rng.choice(
            COLLECTIONS[:1] * 6 + COLLECTIONS[::2] + [("Playlist", "unknown")]
        )
        sampled_ids = rng.choices([None, *VIDEO_IDS[-12:]], k=rng.randrange(8))
        video_ids = rng.choice([None, *[sampled_ids] * 8])
        error = rng.choice(ERRORS)
        rows.append(
            (
                crawl_id,
                *collection,
                video_ids,
                error,
                _random_timestamp(rng),
                _random_timestamp(rng),
            )
        )
    return rows


def _generate_aliases():
    old = FORMER_CHANNELS
    chain = list(zip(old[:17], [*old[1:17], "user/u"], strict=True))
    cycles = [
        (old[17], old[17]),
        (old[18], old[19]),
        (old[19], old[18]),
        (old[20], old[19]),
    ]
    return [
        *chain,
        *cycles,
        (old[21], old[9]),
        (old[22], "@nowhere"),
        ("@both", "c/x y"),
    ]
