"""Speech recognition models and batch inference over audio.

Jobs take a *loader*: a picklable zero-argument function that returns a function from bytes to
text. The loader runs on the worker, so model weights are never serialized with a task.
"""

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import pyarrow as pa

from reelbook.workers.models import format_error

SpeechModel = Callable[[bytes], str]
SpeechLoader = Callable[[], SpeechModel]

DOWNLOAD_FAILED = "download_failed"
MODEL_FAILED = "model_failed"

RESULT_COLUMNS = ("text", "error", "model_error")


def load_stand_in() -> SpeechModel:
    """Load a stub model for synthetic audio: strict UTF-8 text with runs of NUL bytes as pauses."""
    pause_pattern = re.compile("\0+")

    def transcribe(content: bytes) -> str:
        try:
            return pause_pattern.sub(" ", content.decode())
        except UnicodeDecodeError as error:
            raise ValueError(f"invalid byte at {error.start}") from error

    return transcribe


def load_whisper(size: str = "base") -> SpeechModel:
    """Load a pretrained multilingual model for real audio. Executors need `whisper` and `ffmpeg`."""
    try:
        import whisper
    except ImportError as error:
        raise RuntimeError(
            "Real audio needs the whisper package on every executor"
        ) from error
    model = whisper.load_model(size)

    def transcribe(content: bytes) -> str:
        # The decoder requires a file path. A Linux memfd provides one and needs no cleanup.
        with open(os.memfd_create("audio"), "wb") as file:
            file.write(content)
            file.flush()
            return model.transcribe(f"/proc/{os.getpid()}/fd/{file.fileno()}")["text"]

    return transcribe


def recognize_batches(
    load_model: SpeechLoader, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Transcribe the `content` column, replacing it with `text`, `error` and `model_error`.

    Exactly one of `text` and `error` is null. `model_error` holds the model's own error message.

    The model is loaded lazily, on the first file that needs it. Failing to load it fails the
    task, whereas an unreadable file only fails its own row.
    """
    get_model = cache(load_model)

    def recognize(content: bytes | None) -> dict[str, bytes | str]:
        if not content:
            return {"error": DOWNLOAD_FAILED}
        model = get_model()
        try:
            # Encode here so that invalid text output is handled like any other model failure.
            return {"text": model(content).encode()}
        except Exception as error:
            return {"error": MODEL_FAILED, "model_error": format_error(error)}

    for batch in batches:
        results = [recognize(content.as_py()) for content in batch["content"]]
        output_batch = batch.drop_columns("content")
        for name in RESULT_COLUMNS:
            values = pa.array([result.get(name) for result in results], pa.string())
            output_batch = output_batch.append_column(name, values)
        yield output_batch
