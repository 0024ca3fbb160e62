from pathlib import Path

import pytest

from reelbook.cli import find_jobs, main
from tests.comparing import collect_sorted_rows
from tests.tables import crawl, write_inbox_file, make_all_outcome_tables


def test_listing_supports_custom_site(land, output):
    options = [
        "--url",
        "clips.test/@c",
        "--site",
        "Clips",
        "clips.test",
        "--output",
        output,
    ]
    main(["single_url_listing", land(**make_all_outcome_tables()), *options])
    assert (
        Path(output).read_text()
        == ",Title,URL,Duration,Author\n0,t,watch/spoken,61,a\n"
    )


def test_output_option_writes_result_as_parquet(spark, land, output):
    main(
        [
            "pick_caption",
            land(**make_all_outcome_tables()),
            "--languages",
            "a.en",
            "--output",
            output,
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(output)) == [
        ("caption", "a.en", 1, None)
    ]


def test_load_model_option_accepts_import_path(land, capsys):
    loader = "reelbook.workers.speech:load_stand_in"
    main(
        ["transcribe_audio", land(**make_all_outcome_tables()), "--load-model", loader]
    )
    assert "<spoken> aloud" in capsys.readouterr().out


@pytest.mark.parametrize(
    "name", ["video_report", "single_url_listing", "caption_phrase_search"]
)
def test_arguments_with_sample_defaults_are_required(name, capsys):
    with pytest.raises(SystemExit):
        main([name, "folder"])
    assert "arguments are required" in capsys.readouterr().err


def test_streaming_job_reads_from_inbox(empty_dir, tmp_path, capsys):
    write_inbox_file(tmp_path, "collection_crawls", [crawl(1, "P", 0, ["newcomer"])])
    main(
        [
            "stream_new_videos",
            empty_dir,
            "--inbox",
            str(tmp_path),
            "--files-per-batch",
            "1",
        ]
    )
    assert "newcomer" in capsys.readouterr().out


@pytest.mark.parametrize("name", find_jobs())
def test_every_job_prints_help(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([name, "--help"])
    assert exc_info.value.code == 0
    assert "--output" in capsys.readouterr().out
