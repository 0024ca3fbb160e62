from urllib.parse import parse_qsl, urlparse

from hypothesis import given, settings
from hypothesis import strategies as st

from reelbook.functions import urls
from reelbook.functions.urls import CHANNEL, PLAYLIST, VIDEO_OR_UNKNOWN, Site
from reelbook.plans.requests.urls import route_urls, url_parts
from tests.comparing import collect_sorted_rows, run_sql
from tests.tables import SITE, evaluate_column_function

NON_SITE_URL_ERROR = "Không phải URL VideoSite"

# Maps each URL to its expected label and collection key.
ROUTE_CASES = {
    f"{SITE}/@demo": (CHANNEL, "@demo"),
    "videosite.example/channel/UC1": (CHANNEL, "channel/UC1"),
    "http://videosite.example/c/demo;tab=1": (CHANNEL, "c/demo"),
    "www.videosite.example/user/demo/videos": (CHANNEL, "user/demo"),
    f"{SITE}/@two words": (CHANNEL, "@two words"),
    f"{SITE}/@/c/later": (CHANNEL, "c/later"),
    f"{SITE}/@": (CHANNEL, None),
    "HTTPS://videosite.example/@demo": (CHANNEL, "@demo"),
    "https://[videosite.example/@demo": (CHANNEL, "@demo"),
    "https://notvideosite.example/c/a": (CHANNEL, "c/a"),
    "https://blog.test/@a?ref=videosite.example": (CHANNEL, "@a"),
    f"{SITE}/playlist?list=PL1": (PLAYLIST, "PL1"),
    "https://vid.example/abc?list=PL1&list=PL2": (PLAYLIST, "PL1"),
    f"{SITE}/watch?list=&list=PL1": (PLAYLIST, "PL1"),
    f"{SITE}/watch?%6Cis%74=P%4C+1 ": (PLAYLIST, "P%4C+1 "),
    f"{SITE}/@demo?list==": (PLAYLIST, "="),
    f"{SITE}/@demo/playlists": (PLAYLIST, None),
    f"{SITE}/play\tlist?LIST=PL1": (PLAYLIST, None),
    "ftp://playlist.videosite.example/a": (PLAYLIST, None),
    "https://vid.example/abc": (VIDEO_OR_UNKNOWN, None),
    f"{SITE}/watch?v=abc&list=": (VIDEO_OR_UNKNOWN, None),
    f"{SITE}/watch?playlist=PL1": (VIDEO_OR_UNKNOWN, None),
    f"{SITE}/watch#x?list=PL1": (VIDEO_OR_UNKNOWN, None),
    f"{SITE}/channel": (VIDEO_OR_UNKNOWN, None),
    "https://VIDEOSITE.EXAMPLE/@demo": (NON_SITE_URL_ERROR, None),
    "https://blog.test/playlist?list=1": (NON_SITE_URL_ERROR, None),
    "": (NON_SITE_URL_ERROR, None),
    None: (None, None),
}

VIDEO_LINK_CASES = {
    f"{SITE}/watch?v=abc&v=later": "abc",
    f"{SITE}/watch?v=&%76=a%2Db": "a-b",
    f"{SITE}/shorts/abc//?V=other": "abc",
    "vid.example/abc;t=1#top": "abc",
    "vid.example": None,
    None: None,
}

# Synthetic tokens for building malformed URLs, covering every kind of invalid UTF-8 escape.
URL_TOKENS = [
    *"/?#&=;+% \t\naé🎬\u2028",
    "list",
    "%4",
    "%41",
    "%c3%A9",
    "%C3",
    "%FF",
    "%E2%82",
    "%-1",
]
URL_TOKENS += [
    "%ED%A0%80",
    "%ed%9f%bf",
    "%C0%80",
    "%E0%80%80",
    "%F0%9F%8E",
    "%F4%90%80%80",
    "&k=",
]
url_suffixes = st.lists(st.sampled_from(URL_TOKENS), max_size=12).map("".join)


def test_url_labels_and_collection_keys(spark):
    labels = evaluate_column_function(spark, urls.classify_url, ROUTE_CASES)
    keys = evaluate_column_function(
        spark, lambda url: urls.collection_key(url, urls.classify_url(url)), ROUTE_CASES
    )
    assert dict(zip(ROUTE_CASES, zip(labels, keys))) == ROUTE_CASES


def test_classify_url_accepts_custom_site(spark):
    site = Site("Clips", ("clips.test",))
    labels = evaluate_column_function(
        spark, lambda url: urls.classify_url(url, site), ["clips.test/@a", SITE]
    )
    assert labels == [CHANNEL, "Không phải URL Clips"]


def test_linked_video_id(spark):
    assert (
        dict(
            zip(
                VIDEO_LINK_CASES,
                evaluate_column_function(spark, urls.linked_video_id, VIDEO_LINK_CASES),
            )
        )
        == VIDEO_LINK_CASES
    )


def reference_url_parts(url):
    parsed = urlparse(url)
    pairs = parse_qsl(parsed.query)
    return (
        url,
        parsed.path,
        parsed.query,
        [pair[0] for pair in pairs],
        [pair[1] for pair in pairs],
    )


@settings(max_examples=8)
@given(st.lists(url_suffixes, min_size=60, max_size=60))
def test_url_parts_match_standard_library(spark, suffixes):
    raw_urls = [
        SITE + prefix + suffix for suffix in suffixes for prefix in ("/", "?q=")
    ]
    parts = evaluate_column_function(spark, urls.url_parts, raw_urls)
    assert [tuple(row) for row in parts] == [
        reference_url_parts(url) for url in raw_urls
    ]


def test_url_parts_of_sample_requests(spark, sample_dir):
    raw_urls = dict(
        collect_sorted_rows(
            run_sql("SELECT request_id, url FROM url_requests", sample_dir)
        )
    )
    rows = collect_sorted_rows(url_parts(spark, sample_dir))
    assert [row[0] for row in rows] == sorted(raw_urls)
    for request_id, normalized, *parts in rows:
        if raw_urls[request_id] is None:
            assert [normalized, *parts] == [None] * 5
        else:
            # urlparse rejects a host with an unclosed bracket, so strip it for the reference result.
            assert normalized.endswith(raw_urls[request_id])
            assert (
                tuple(parts) == reference_url_parts(normalized.replace("//[", "//"))[1:]
            )


def test_non_collection_requests_are_written_to_unrouted_table_with_label(
    spark, empty_dir, output
):
    raw_urls = [f"{SITE}/@a", "vid.example/abc", "blog.test", None]
    assert collect_sorted_rows(
        route_urls(spark, empty_dir, urls=raw_urls, output=output)
    ) == [(0, CHANNEL, "@a")]
    assert collect_sorted_rows(spark.read.parquet(f"{output}_unrouted")) == [
        (1, "vid.example/abc", VIDEO_OR_UNKNOWN),
        (2, "blog.test", NON_SITE_URL_ERROR),
        (3, None, None),
    ]
