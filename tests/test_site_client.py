import tracemalloc
from unittest import mock

import pyarrow as pa
import pytest

from reelbook.workers.site_client import Connection
from tests.comparing import collect_sorted_rows


def test_only_potentially_invalid_values_use_scalar_conversion():
    records = {
        "plain": {"title": "t", "length_s": 2**63 - 1},
        "huge": {"length_s": 2**63},
        "torn": {"title": "\ud800"},
        "accented": {"title": "chào"},
    }
    client = mock.Mock(video=lambda video_id: [records[video_id]])
    string_fields = dict.fromkeys(["video_id", "title", "fetch_error"], pa.string())
    schema = pa.schema(string_fields | {"length_s": pa.int64()})
    keys = pa.record_batch({"video_id": list(records)})
    with mock.patch.object(pa, "scalar", wraps=pa.scalar) as scalar_spy:
        responses = list(Connection(lambda: client).call("video", schema, [keys]))
    assert collect_sorted_rows(pa.Table.from_batches(responses)) == [
        ("accented", "chào", None, None),
        ("huge", None, "length_s is no int64", None),
        ("plain", "t", None, 2**63 - 1),
        ("torn", None, "title is no string", None),
    ]
    assert scalar_spy.call_count == 3


def call_with_stub_client(method, field_name, data_type, values):
    client = mock.Mock(**{method: lambda video_id: [{field_name: values[video_id]}]})
    schema = pa.schema(
        {"video_id": pa.string(), field_name: data_type, "fetch_error": pa.string()}
    )
    keys = pa.record_batch({"video_id": list(values)})
    return pa.Table.from_batches(
        Connection(lambda: client).call(method, schema, [keys])
    )


@pytest.mark.parametrize(
    ("method", "name", "kind", "piece", "n_copies"),
    [
        ("caption", "srt", pa.string(), "a cue 😀", 1),
        ("caption", "srt", pa.string(), "a cue 😀".encode(), 0),
        ("audio", "content", pa.binary(), bytes(range(246, 256)), 0),
    ],
    ids=["text", "encoded_text", "audio"],
)
def test_large_value_is_copied_only_for_encoding(method, name, kind, piece, n_copies):
    values = {"a": piece, "b": piece * 1_000_000, "c": None}
    initial_arrow_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        responses = call_with_stub_client(method, name, kind, values)
        used_bytes = (
            tracemalloc.get_traced_memory()[1]
            + pa.total_allocated_bytes()
            - initial_arrow_bytes
        )
    finally:
        tracemalloc.stop()
    expected = pa.array(list(values.values()), kind)
    assert responses[name].combine_chunks().equals(expected)
    assert collect_sorted_rows(responses.drop_columns(name)) == [
        ("a", None),
        ("b", None),
        ("c", None),
    ]
    assert used_bytes < (n_copies + 0.5) * expected.nbytes


def test_invalid_unicode_in_large_text_fails_only_its_own_call():
    # These malformed values are synthetic.
    cues = "a cue\n" * 2_000_000
    values = {
        "cut": cues.encode() + b"\xf0\x9f",
        "sound": "a cue",
        "torn": cues + "\ud800",
    }
    assert collect_sorted_rows(
        call_with_stub_client("caption", "srt", pa.string(), values)
    ) == [
        ("cut", None, "srt is no string"),
        ("sound", "a cue", None),
        ("torn", None, "srt is no string"),
    ]
