"""Test incremental, exactly-once ingestion of audio files from a download directory.

The files contain placeholder text instead of audio, and some are deliberately truncated.
"""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reelbook.plans.catalog.loading import land_audio_files
from reelbook.plans.transcripts.summaries import summarize_videos
from reelbook.sources.catalog import Catalog
from tests.comparing import collect_sorted_rows
from tests.stopping import Stopped, interrupt_before_commit
from tests.tables import video


class AudioLandingHarness:
    """Manage a directory of audio files and the catalog audio table they are ingested into."""

    def __init__(self, spark, tmp_path):
        self.spark = spark
        self.folder = tmp_path / "downloads"
        self.data_dir = tmp_path / "site"
        self.table = self.data_dir / "audio.parquet"
        self.folder.mkdir()

    def save(self, mtime, **contents):
        for video_id, content in contents.items():
            path = self.folder / f"stream0.{video_id}.m4a"
            path.write_text(content)
            os.utime(path, (mtime, mtime))

    def land(self, **options):
        changes_df = land_audio_files(
            self.spark, str(self.folder), output=str(self.table), **options
        )
        return collect_sorted_rows(changes_df.drop("stream_no"))

    def landed(self):
        audio_df = Catalog(self.spark, str(self.data_dir))["audio"]
        return [
            (video_id, content.decode())
            for video_id, _, content in collect_sorted_rows(audio_df)
        ]

    def n_rows_written(self):
        return sum(
            pq.read_metadata(file).num_rows for file in self.table.glob("part-*")
        )


def test_ingests_only_new_larger_or_more_recent_files(strained, tmp_path):
    harness = AudioLandingHarness(strained, tmp_path)
    assert harness.land() == harness.landed() == []
    harness.save(
        1, cut="ha", same="same", redone="old", shrunk="whole", freed="gone", empty=""
    )
    assert {change for _, change, _ in harness.land()} == {"inserted"}

    harness.save(
        2, cut="half no more", redone="new", shrunk="wh", freed="", _fresh="fresh"
    )
    assert harness.land() == [
        ("_fresh", "inserted", 5),
        ("cut", "updated", 12),
        ("freed", "kept", 4),
        ("redone", "updated", 3),
        ("same", "kept", 4),
        ("shrunk", "kept", 5),
    ]
    expected = ["fresh", "half no more", "gone", "new", "same", "whole"]
    assert [content for _, content in harness.landed()] == expected
    assert {change for _, change, _ in harness.land()} == {"kept"}
    assert harness.n_rows_written() == 5 + 3


def test_interrupted_ingestion_resumes_after_last_committed_batch(
    spark, land, model, tmp_path
):
    harness = AudioLandingHarness(spark, tmp_path)
    video_ids = sorted(f"v{n}" for n in range(20))
    harness.save(1, **{video_id: video_id for video_id in video_ids})
    with interrupt_before_commit(f"{harness.table}/_files", 1), pytest.raises(Stopped):
        harness.land(n_buckets=2, portions=3)
    n_unchanged = [change for _, change, _ in harness.land()].count("kept")
    assert 0 < n_unchanged < len(video_ids)
    assert harness.landed() == [(video_id, video_id) for video_id in video_ids]

    tables_dir = land(
        videos=map(video, video_ids),
        media_streams=[(video_id, 0, True, 1) for video_id in video_ids],
    )
    for path in Path(tables_dir).iterdir():
        if path.name != harness.table.name:
            (harness.data_dir / path.name).symlink_to(path)
    summaries_df = summarize_videos(spark, str(harness.data_dir), load_model=model.load)
    assert collect_sorted_rows(summaries_df) == [
        (video_id, f"{video_id}...") for video_id in video_ids
    ]
    assert model.heard == [video_id.encode() for video_id in video_ids]


def test_refuses_to_overwrite_plain_parquet_table(spark, land, tmp_path):
    with pytest.raises(FileExistsError):
        land_audio_files(spark, str(tmp_path), output=f"{land()}/audio.parquet")
