import subprocess
import sys
import uuid
from pathlib import Path
from random import Random
from types import SimpleNamespace
from unittest import mock

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from reelbook.cli import main
from reelbook.operators import speech
from reelbook.operators.alignment import edit_distances
from reelbook.plans.transcripts import recognition
from reelbook.sources.schemas import TABLES
from reelbook.workers.edit_distance import solve_tile
from reelbook.workers.models import cache_per_worker
from reelbook.workers.speech import load_stand_in, load_whisper, recognize_batches
from tests.comparing import collect_sorted_rows, get_sql_rows
from tests.stopping import Stopped
from tests.tables import make_df, video

sequences = st.lists(st.sampled_from("abc"), min_size=1, max_size=12)


def levenshtein(source, target):
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(target, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def run_recognition(load_model, *batches):
    record_batches = (
        pa.record_batch({"content": pa.array(batch, pa.binary())}) for batch in batches
    )
    results = recognize_batches(load_model, record_batches)
    return [
        (row["text"], row["error"]) for batch in results for row in batch.to_pylist()
    ]


def test_model_is_loaded_lazily_and_only_once():
    load_calls = []

    def load_model():
        load_calls.append(1)
        return bytes.decode

    assert run_recognition(load_model, [None, b""]) == [(None, "download_failed")] * 2
    assert not load_calls
    assert run_recognition(load_model, [b"\xff"], [b" a "]) == [
        (None, "model_failed"),
        (" a ", None),
    ]
    assert len(load_calls) == 1


@pytest.mark.parametrize(
    "answer", [None, 7, "\ud800"], ids=["none", "number", "surrogate"]
)
def test_invalid_model_output_fails_only_its_own_file(answer):
    assert run_recognition(lambda: lambda content: answer, [b"x"]) == [
        (None, "model_failed")
    ]


def test_model_load_error_fails_task(monkeypatch):
    monkeypatch.setitem(sys.modules, "whisper", None)
    with pytest.raises(RuntimeError, match="whisper package"):
        run_recognition(load_whisper, [b"x"])


@pytest.mark.skipif(sys.platform != "linux", reason="memory files are a Linux feature")
def test_whisper_model_receives_file_path(monkeypatch):
    # Stub the whisper package with a model that returns the file contents as the transcript.
    fake_model = SimpleNamespace(
        transcribe=lambda path: {"text": Path(path).read_text()}
    )
    monkeypatch.setitem(
        sys.modules, "whisper", SimpleNamespace(load_model=lambda size: fake_model)
    )
    assert run_recognition(load_whisper, [b"hello"]) == [("hello", None)]


def test_rerun_transcribes_only_previously_missing_audio(spark, land, model, output):
    tables = {
        "videos": [video("early"), video("late")],
        "media_streams": [("early", 0, True, 1), ("late", 0, True, 1)],
    }
    audio = [("early", 0, b"first"), ("late", 0, b"second")]

    def run_job(audio_rows):
        data_dir = land(**tables, audio=audio_rows)
        return recognition.speech_recognition(
            spark, data_dir, load_model=model.load, output=output
        )

    early_row = ("early", "speech", "first")
    assert collect_sorted_rows(run_job(audio[:1])) == [
        early_row,
        ("late", "download_failed", None),
    ]
    assert collect_sorted_rows(run_job(audio)) == [
        early_row,
        ("late", "speech", "second"),
    ]
    assert model.heard == [b"first", b"second"]


@pytest.mark.parametrize(
    "job", [recognition.transcribe_audio, recognition.speech_recognition]
)
def test_small_audio_table_is_transcribed_across_multiple_tasks(
    spark, land, model, job
):
    video_ids = [f"v{n:02}" for n in range(60)]
    data_dir = land(
        videos=map(video, video_ids),
        media_streams=[(video_id, 0, True, 1) for video_id in video_ids],
        audio=[(video_id, 0, video_id.encode()) for video_id in video_ids],
    )
    job(spark, data_dir, load_model=model.load)
    assert model.heard == [video_id.encode() for video_id in video_ids]
    assert model.n_tasks == 8


def test_resource_profile_applies_only_to_inference_stage():
    command = [sys.executable, "-m", "tests.model_resources"]
    repo_root = Path(__file__).parents[1]
    stdout = subprocess.check_output(command, cwd=repo_root, text=True, timeout=300)
    assert stdout.split()[-3:] == ["1", "2", "1"]


def test_cli_options_set_task_resource_requests(empty_dir):
    options = [
        "--load-model",
        "reelbook.workers.speech:load_whisper",
        "--model-gpus",
        "0.5",
    ]
    with mock.patch.object(
        speech, "run_model", side_effect=Stopped
    ) as mock_run_model, pytest.raises(Stopped):
        main(["transcribe_audio", empty_dir, *options, "--model-cpus", "4"])
    loader = mock_run_model.call_args.args[2]
    requests = {
        name: request.amount for name, request in loader.profile.taskResources.items()
    }
    assert (loader.load, requests) == (load_whisper, {"cpus": 4, "gpu": 0.5})


def test_warns_only_for_stand_in_model(spark, model, recwarn):
    audio = make_df(spark, [], TABLES["audio"])
    speech.transcribe_audio(audio, model.load)
    assert speech.StandInModelWarning not in {warning.category for warning in recwarn}
    with pytest.warns(speech.StandInModelWarning):
        speech.transcribe_audio(audio, load_stand_in)


def test_worker_caches_model_across_tasks(spark):
    load_model = cache_per_worker(spark.sparkContext, lambda: uuid.uuid4().hex)

    def emit_model_ids(batches):
        return (pa.record_batch({"model": [load_model()]}) for _ in batches)

    n_tasks = 4 * spark.sparkContext.defaultParallelism
    model_ids = collect_sorted_rows(
        spark.range(0, n_tasks, 1, n_tasks).mapInArrow(emit_model_ids, "model string")
    )
    assert len(set(model_ids)) < len(model_ids) == n_tasks


@settings(max_examples=500)
@given(
    st.lists(sequences, min_size=1, max_size=3),
    st.lists(sequences, min_size=1, max_size=3),
)
def test_tiled_edit_distance_matches_reference(source_chunks, target_chunks):
    bottom_edges = [None] * len(target_chunks)
    for source_chunk in source_chunks:
        right_edge = None
        for n, target_chunk in enumerate(target_chunks):
            bottom_edges[n], right_edge = solve_tile(
                source_chunk, target_chunk, bottom_edges[n], right_edge
            )
    source = sum(source_chunks, [])
    target = sum(target_chunks, [])
    assert len(source) + sum(b"".join(bottom_edges)) - len(target) == levenshtein(
        source, target
    )


def test_edit_distances_across_multiple_tiles(strained):
    rng = Random(0)
    lengths = {
        "big": (40, 37),
        "tall": (50, 3),
        "wide": (1, 48),
        "small": (4, 4),
        "mute": (20, 0),
    }
    lengths["several stretched tiles"] = (150, 5)
    pairs = {
        key: [rng.choices("abc", k=n) for n in sizes] for key, sizes in lengths.items()
    }
    source, target = (
        make_df(
            strained,
            [
                (key, n, pairs[key][side][n : n + 7])
                for key in pairs
                for n in range(0, 154, 7)
            ],
            "key string, passage_no bigint, terms array<string>",
        )
        for side in (0, 1)
    )
    expected = [(key, *lengths[key], levenshtein(*pair)) for key, pair in pairs.items()]
    assert collect_sorted_rows(edit_distances(source, target, "key")) == sorted(
        expected
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_word_error_rate_matches_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    transcripts, streams, speech_rows = (
        get_sql_rows(name, data_dir)
        for name in ("resolve_transcript", "pick_audio_stream", "transcribe_audio")
    )
    selected_streams = {row[:2] for row in streams}
    recognized_texts = {
        row[0]: row[2]
        for row in speech_rows
        if row[:2] in selected_streams and row[2] is not None
    }

    def tokenize(text):
        return [
            term.lower() for term in regex.findall(r"[\p{L}\p{M}\p{Nd}]+", text or "")
        ]

    expected = []
    for video_id, outcome, transcript in transcripts:
        if (
            outcome != "speech"
            and video_id in recognized_texts
            and (reference := tokenize(transcript))
        ):
            hypothesis = tokenize(recognized_texts[video_id])
            edits = levenshtein(reference, hypothesis)
            rate = edits / len(reference)
            expected.append(
                (video_id, outcome, len(reference), len(hypothesis), edits, rate)
            )
    assert (
        collect_sorted_rows(recognition.speech_word_error_rate(spark, data_dir))
        == expected
    )
