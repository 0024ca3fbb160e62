"""Parsing and classification of user-entered URLs.

Spark's `parse_url` rejects spaces and other common malformed input, so these functions use string
matching and accept any string. Matching is case-sensitive and input is not trimmed.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# URL classification labels. The last two are Vietnamese for "not a URL of <site>" and
# "ordinary video or unknown".
PLAYLIST = "Playlist"
CHANNEL = "Channel"
EXTERNAL_URL_LABEL = "Không phải URL {site}"
VIDEO_OR_UNKNOWN = "Video thông thường hoặc không xác định"

# Playlists are identified by a query parameter or path substring, and channels by a path
# segment prefix.
PLAYLIST_PARAMETER = "list"
PLAYLIST_PATH = "/playlist"
CHANNEL_PREFIXES = "channel/|c/|user/|@"
VIDEO_PARAMETER = "v"


@dataclass(frozen=True)
class Site:
    """A video site's display name and the substrings that identify its URLs."""

    name: str
    markers: tuple[str, ...]


DEFAULT_SITE = Site("VideoSite", ("videosite.example", "vid.example"))


def is_site_url(url: Column, site: Site = DEFAULT_SITE) -> Column:
    """Return whether the URL contains any of the site's markers. The host is not validated."""
    return reduce(or_, (url.contains(marker) for marker in site.markers))


def normalize_url(url: Column) -> Column:
    """Prepend `https://` unless the URL already starts with `http://` or `https://`."""
    return F.regexp_replace(url, r"\A(?!https?://)", "https://")


def url_path(url: Column) -> Column:
    """Extract the undecoded path, dropping any `;` parameters from its last segment."""
    path = F.regexp_extract(
        _strip_tabs_and_newlines(normalize_url(url)), r"//[^/?#]*([^?#]*)", 1
    )
    return F.regexp_replace(path, r";[^/]*+\z", "")


def url_query(url: Column) -> Column:
    """Extract the undecoded query between the first `?` and the fragment; empty if absent."""
    return F.regexp_extract(_strip_tabs_and_newlines(url), r"\A[^?#]*\?([^#]*)", 1)


def percent_decode(text: Column) -> Column:
    """Decode `+` and `%XX`. Malformed escapes are preserved, and invalid UTF-8 becomes U+FFFD."""
    escaped = F.regexp_replace(text, r"%(?!\p{XDigit}{2})", "%25")
    # The JVM would emit one U+FFFD for a whole encoded surrogate; Unicode calls for one per byte.
    return F.url_decode(F.regexp_replace(escaped, "(?i)%ED(?=%[AB])", "%FF"))


def url_parts(url: Column) -> Column:
    """Return a struct of `normalized_url`, `path`, `query`, `param_names` and `param_values`.

    The two arrays hold decoded parameters with non-empty values, preserving order and duplicates.
    """
    query = url_query(url)
    param_pattern = F.lit("(?:^|&)([^&=]*)=([^&]+)")
    names, values = (
        F.transform(F.regexp_extract_all(query, param_pattern, group), percent_decode)
        for group in (1, 2)
    )
    return F.struct(
        normalize_url(url).alias("normalized_url"),
        url_path(url).alias("path"),
        query.alias("query"),
        names.alias("param_names"),
        values.alias("param_values"),
    )


def classify_url(url: Column, site: Site = DEFAULT_SITE) -> Column:
    """Label a URL. Playlists take precedence over channels, so `/@name/playlists` is a playlist."""
    path = url_path(url)
    has_playlist_param = _first_query_value(url, PLAYLIST_PARAMETER).isNotNull()
    return (
        F.when(~is_site_url(url, site), EXTERNAL_URL_LABEL.format(site=site.name))
        .when(has_playlist_param | path.contains(PLAYLIST_PATH), PLAYLIST)
        .when(path.rlike(f"/(?:{CHANNEL_PREFIXES})"), CHANNEL)
        .when(url.isNotNull(), VIDEO_OR_UNKNOWN)
    )


def collection_key(url: Column, label: Column) -> Column:
    """Return the undecoded playlist ID or channel key (`@name`, `user/name`, ...), or null."""
    channel_key = F.regexp_substr(
        url_path(url), F.lit(f"(?<=/)(?:{CHANNEL_PREFIXES})[^/]+")
    )
    playlist_id = _first_query_value(url, PLAYLIST_PARAMETER)
    return F.when(label == PLAYLIST, playlist_id).when(label == CHANNEL, channel_key)


def linked_video_id(url: Column) -> Column:
    """Extract the video ID from the `v` parameter, falling back to the last path segment."""
    last_segment = F.regexp_substr(url_path(url), F.lit(r"(?<=/)[^/]++(?=/*\z)"))
    return F.coalesce(
        percent_decode(_first_query_value(url, VIDEO_PARAMETER)), last_segment
    )


def _strip_tabs_and_newlines(url: Column) -> Column:
    return F.regexp_replace(url, r"[\t\r\n]", "")


def _first_query_value(url: Column, name: str) -> Column:
    """Return a parameter's first non-empty value, undecoded. Percent-encoded names also match."""
    name_pattern = "".join(f"(?:{char}|(?i:%{ord(char):02x}))" for char in name)
    values = F.regexp_extract_all(
        url_query(url), F.lit(f"(?:^|&){name_pattern}=([^&]+)"), 1
    )
    return F.get(values, 0)
