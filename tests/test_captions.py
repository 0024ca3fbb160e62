import re
import time
from itertools import product

import pytest

from reelbook.functions.subrip import clean_subtitle
from reelbook.operators import captions
from reelbook.operators.transcripts import caption_summaries
from reelbook.plans.captions import moments, tracks
from reelbook.sources.catalog import Catalog
from reelbook.workspace import keep
from tests.comparing import get_formatted_plan, collect_sorted_rows


def cues(video_id, texts):
    return [
        (video_id, "en", n, n * 1000, n * 1000 + 900, text)
        for n, text in enumerate(texts)
    ]


def test_passage_cleaning_matches_full_track_for_all_bracket_combinations(
    strained, land
):
    # Synthetic cues; the `strained` session splits them into chunks of two.
    bracket_cases = product(["a", "b<", ">c", ">d<", "<>"], repeat=5)
    rows = [
        cue
        for n, texts in enumerate(bracket_cases)
        for cue in cues(str(n), ["<i>", *texts, "e"])
    ]
    data_dir = land(
        caption_cues=rows, caption_tracks={(row[0], "en", None, None) for row in rows}
    )
    rendered_df = tracks.render_srt(strained, data_dir)
    expected = rendered_df.select(
        "video_id", "lang_code", clean_subtitle(rendered_df["srt"])
    )
    expected = collect_sorted_rows(expected)
    assert collect_sorted_rows(tracks.clean_subtitle(strained, data_dir)) == expected

    catalog = Catalog(strained, data_dir)
    for n in (1, 3):
        leads_df = captions.get_preferred_track_leads(
            catalog["caption_tracks"], catalog["caption_cues"], n
        )
        expected_leads = [
            (*track, " ".join(text.split()[:n])) for *track, text in expected
        ]
        assert collect_sorted_rows(leads_df.drop("fetch_error")) == expected_leads


def test_cleans_text_with_unmatched_brackets_in_linear_time(spark, land):
    rows = cues("as cues", ["i <3 you"] * 100_000)
    srt = "\n\n".join(
        f"{n}\n00:00:00,000 --> 00:00:01,000\ni <3 you" for n in range(100_000)
    )
    track_rows = [("as cues", "en", None, None), ("as text", "en", srt, None)]
    data_dir = land(caption_cues=rows, caption_tracks=track_rows)
    start_time = time.monotonic()
    cleaned_rows = collect_sorted_rows(tracks.clean_subtitle(spark, data_dir))
    assert [text == " ".join(["i <3 you"] * 100_000) for *_, text in cleaned_rows] == [
        True,
        True,
    ]
    assert time.monotonic() - start_time < 120


def test_summaries_push_down_language_filter_and_avoid_shuffling_full_tracks(
    strained, awkward_dir, monkeypatch
):
    captured_dfs = []
    monkeypatch.setattr(
        "reelbook.workspace.keep", lambda df: captured_dfs.append(df) or keep(df)
    )
    catalog = Catalog(strained, awkward_dir)
    captured_dfs.append(caption_summaries(catalog["videos"], catalog))
    first_pass_nodes, second_pass_nodes = (
        re.split(r"\n(?=\(\d+\) )", get_formatted_plan(df)) for df in captured_dfs
    )

    scans = [
        node
        for node in first_pass_nodes + second_pass_nodes
        if "ReadSchema" in node and "cue_no" in node
    ]
    assert scans and all("In(lang_code, [a.en,a.vi,en,vi])" in scan for scan in scans)
    shuffles = [
        node
        for node in first_pass_nodes + second_pass_nodes
        if re.match(r"\(\d+\) Exchange", node)
    ]
    assert shuffles and not any("srt#" in shuffle for shuffle in shuffles)
    assert any(
        re.search(r"dense_rank.*, 30, Partial", node) for node in first_pass_nodes
    )


@pytest.mark.parametrize(
    ("texts", "expected"),
    [
        (
            ["one", "two", "th<", *["swallowed"] * 20, ">ree", "four", "five", "<six"],
            ["one two", "three", "four five", "<six"],
        ),
        ([">> word", "<3"] * 20, [">> word > word", *["> word"] * 18, "<3"]),
    ],
    ids=["one long tag", "a tag across every cut"],
)
def test_passages_stay_short_when_tags_span_chunks(strained, land, texts, expected):
    data_dir = land(
        caption_cues=cues("v", texts), caption_tracks=[("v", "en", None, None)]
    )
    catalog = Catalog(strained, data_dir)
    passages_df = captions.get_track_passages(
        catalog["caption_tracks"], catalog["caption_cues"]
    )
    assert [row[-1] for row in collect_sorted_rows(passages_df)] == expected


def test_cues_round_trip_through_srt(strained, land, output):
    rows = cues("v", ["plain", "two\nlines", " padded ", "12", "<i>đêm</i>", ""])
    ((*track, _, srt),) = collect_sorted_rows(
        tracks.render_srt(strained, land(caption_cues=rows + rows[:2]))
    )
    # The last block is intentionally truncated.
    data_dir = land(caption_tracks=[(*track, f"{srt}\n\n7\n00:00", None)])
    tracks.parse_srt(strained, data_dir, output=output)
    assert collect_sorted_rows(strained.read.parquet(output)) == rows
    assert collect_sorted_rows(strained.read.parquet(f"{output}_quarantine")) == [
        ("v", "en", 7, "7\n00:00")
    ]


def test_language_priority_is_configurable(spark, land):
    data_dir = land(caption_tracks=[("v", "en", "x", None), ("v", "fr", None, "")])
    selected_df = tracks.pick_caption(spark, data_dir, languages=["de", "fr", "en"])
    assert collect_sorted_rows(selected_df) == [("v", "fr", 2, "")]


def test_phrase_search_supports_repeated_terms_and_overlapping_matches(strained, land):
    data_dir = land(
        caption_cues=cues("v", ["no", "La", None, "la, LA", "<i>la</i>", "lab"])
    )
    matches_df = moments.caption_phrase_search(strained, data_dir, phrase="la-la la")
    assert collect_sorted_rows(matches_df) == [
        ("v", "en", 2, 1, 1000, 3900),
        ("v", "en", 3, 3, 3000, 4900),
    ]


def test_phrase_search_rejects_phrase_without_terms(spark, empty_dir):
    with pytest.raises(ValueError, match="no term"):
        moments.caption_phrase_search(spark, empty_dir, phrase="?!")
