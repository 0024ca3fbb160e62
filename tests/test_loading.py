import hashlib
import json
from datetime import date

from pyspark.sql import functions as F

from reelbook.plans.catalog import loading
from reelbook.sources.audio_files import audio_file_name
from reelbook.sources.request_files import REQUEST_DIALECT
from reelbook.sources.schemas import TABLES, VIDEO_FIELDS
from reelbook.workers.strict_json import parse_record
from tests.comparing import collect_sorted_rows, run_sql
from tests.tables import at, evaluate_column_function, make_df

KEY_FIELDS_JSON = '"video_id": "v", "watch_url": "w"'
TIMESTAMP = "2025-03-03T00:00:00Z"

# Synthetic payloads grouped by expected status. Most are intentionally invalid.
PAYLOADS = {
    "ok": [
        f" \r\n{{{KEY_FIELDS_JSON}}}\t",
        f'{{{KEY_FIELDS_JSON}, "title": null, "Title": 5, "extra": {{"title": 5}}}}',
        f'{{{KEY_FIELDS_JSON}, "title": "\\u0111\\n\\"\\ud83c\\udfac", "author": "", "fetch_error": "null"}}',
        f'{{{KEY_FIELDS_JSON}, "length_s": -0, "view_count": -9223372036854775808}}',
        '{"watch_url": " ", "video\\u005fid": "12", "view_count": 9223372036854775807}',
    ],
    "missing_key": [
        "{}",
        '{"video_id": "v", "watch_url": null}',
        '{"video_id": "", "watch_url": "w"}',
        '{"VIDEO_ID": "v", "WATCH_URL": "w"}',
    ],
    "bad_type": [
        '{"video_id": 5}',
        *(
            f'{{{KEY_FIELDS_JSON}, "title": {value}}}'
            for value in ["5", "true", "[]", "{}"]
        ),
        *(
            f'{{{KEY_FIELDS_JSON}, "length_s": {value}}}'
            for value in ['"5"', "5.0", "5e0", "false", 2**63]
        ),
    ],
    "malformed": [
        *[
            None,
            "",
            "null",
            "5",
            '"{}"',
            f"[{{{KEY_FIELDS_JSON}}}]",
            f"{{{KEY_FIELDS_JSON}",
            f"{{{KEY_FIELDS_JSON},}}",
        ],
        *(
            f"{{{KEY_FIELDS_JSON}}}{suffix}"
            for suffix in [" x", "]", "}", ",", ",{}", "{}", ',"x"]', "\f", "//"]
        ),
        *(
            f'{{{KEY_FIELDS_JSON}, "x": {value}}}'
            for value in ["NaN", "01", "+1", "'a'", '"\t"', '"\\x"']
        ),
        f"\ufeff{{{KEY_FIELDS_JSON}}}",
    ],
}


def decode_expected_fields(payload, status):
    return tuple(
        json.loads(payload).get(name) if status == "ok" else None
        for name in VIDEO_FIELDS
    )


def test_each_record_is_parsed_or_quarantined(spark, land, output):
    cases = [
        (payload, status)
        for status, payloads in PAYLOADS.items()
        for payload in payloads
    ]
    data_dir = land(
        video_records=[(n, payload) for n, (payload, _) in enumerate(cases)]
    )
    records_df = loading.read_video_records(spark, data_dir, output=output)
    assert collect_sorted_rows(records_df) == [
        (n, case[1], *decode_expected_fields(*case)) for n, case in enumerate(cases)
    ]

    n_valid = len(PAYLOADS["ok"])
    assert (
        collect_sorted_rows(spark.read.parquet(output))
        == collect_sorted_rows(records_df.drop("status"))[:n_valid]
    )
    quarantined = collect_sorted_rows(spark.read.parquet(f"{output}_quarantine"))
    assert quarantined == [(n, *case) for n, case in enumerate(cases)][n_valid:]


def test_strict_json_parser_matches_primary_parser():
    for status, payloads in PAYLOADS.items():
        for payload in payloads:
            record = parse_record(
                payload or "", VIDEO_FIELDS, ["video_id", "watch_url"]
            )
            assert record["status"] == status, payload
            assert tuple(map(record.get, VIDEO_FIELDS)) == decode_expected_fields(
                payload, status
            )


def test_validates_oversized_and_deeply_nested_records(spark, land):
    long_number = "1" * 1001
    long_title = "t" * 21_000_000
    status_by_field = {
        f'"length_s": {long_number}': "bad_type",
        f'"unknown": {long_number}': "ok",
        f'"unknown": {"[" * 50_000}{"]" * 50_000}': "ok",
        f'"unknown": {"[" * 50_000}{"]" * 49_999}': "malformed",
        f'"{"n" * 60_000}": 1': "ok",
        f'"title": "{long_title}"': "ok",
    }
    data_dir = land(
        video_records=enumerate(
            f"{{{KEY_FIELDS_JSON}, {field}}}" for field in status_by_field
        )
    )
    records_df = loading.read_video_records(spark, data_dir)
    actual = collect_sorted_rows(
        records_df.select("record_id", "status", F.length("title"))
    )
    assert [status for _, status, _ in actual] == list(status_by_field.values())
    assert actual[-1][-1] == len(long_title)


def test_sample_records_match_stdlib_json_parser(spark, sample_dir):
    def matches_type(value, data_type):
        is_long = type(value) is int and -(2**63) <= value < 2**63
        return value is None or (
            isinstance(value, str) if data_type == "string" else is_long
        )

    def get_expected_status(payload):
        try:
            record = json.loads(payload or "")
        except ValueError:
            record = None
        if not isinstance(record, dict):
            return "malformed"
        if not all(
            matches_type(record.get(name), data_type)
            for name, data_type in VIDEO_FIELDS.items()
        ):
            return "bad_type"
        return (
            "ok"
            if record.get("video_id") and record.get("watch_url")
            else "missing_key"
        )

    assert collect_sorted_rows(loading.read_video_records(spark, sample_dir)) == [
        (
            record_id,
            get_expected_status(payload),
            *decode_expected_fields(payload, get_expected_status(payload)),
        )
        for record_id, payload in collect_sorted_rows(
            run_sql("FROM video_records", sample_dir)
        )
    ]


def test_edge_case_urls_round_trip_through_request_csv(strained, tmp_path):
    urls = [
        None,
        "",
        " ",
        '"',
        '""',
        "a,b",
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb\r",
        "\tđêm🎬 ",
    ]
    urls += ["#", "null", "\0", "a\0b", "\ufeff", "x" * 50_000]
    rows = [(n, url, at(n / 7), at(0)) for n, url in enumerate(urls)]
    requests_df = make_df(strained, rows * 2, TABLES["url_requests"]).coalesce(2)
    requests_df.write.options(**REQUEST_DIALECT).csv(
        f"{tmp_path}/landed_day=2025-03-03"
    )
    loaded_df = loading.read_url_files(strained, str(tmp_path))
    assert collect_sorted_rows(loaded_df) == [(*row, date(2025, 3, 3)) for row in rows]


def test_reloading_day_overwrites_its_requests_and_quarantine(spark, tmp_path, output):
    inbox = tmp_path / "inbox"

    def write_partition(day, *lines):
        partition_dir = inbox / f"landed_day=2025-03-0{day}"
        partition_dir.mkdir(parents=True, exist_ok=True)
        (partition_dir / "a.csv").write_text(
            "\n".join(["request_id,url,requested_at,landed_at", *lines])
        )

    def load_partitions(*days):
        requests_df = loading.read_url_files(
            spark, str(inbox), days=days, output=output
        )
        quarantine_df = loading.get_request_tables(spark, output)[1].read()
        rejected_urls = sorted(
            row.rejected.split(",")[1] for row in quarantine_df.collect()
        )
        return [row[:2] for row in collect_sorted_rows(requests_df)], rejected_urls

    # All but the first record in this partition are intentionally invalid.
    invalid_lines = [
        f"x,bad id,{TIMESTAMP},{TIMESTAMP}",
        f",no id,{TIMESTAMP},{TIMESTAMP}",
        "3,short",
        f"4,bad time,x,{TIMESTAMP}",
    ]
    write_partition(
        3,
        f"1,kept,{TIMESTAMP},{TIMESTAMP}",
        *invalid_lines,
        f"5,long,{TIMESTAMP},{TIMESTAMP},x",
    )
    write_partition(4, f"6,other day,{TIMESTAMP},{TIMESTAMP}")
    write_partition(5, f"7,withdrawn,{TIMESTAMP},{TIMESTAMP}")
    assert load_partitions() == (
        [(1, "kept"), (6, "other day"), (7, "withdrawn")],
        ["bad id", "bad time", "long", "no id", "short"],
    )

    write_partition(3, f"2,corrected,{TIMESTAMP},{TIMESTAMP}")
    write_partition(4, f"6,not loaded again,{TIMESTAMP},{TIMESTAMP}")
    write_partition(5)
    assert load_partitions("2025-03-03", "2025-03-05") == (
        [(2, "corrected"), (6, "other day")],
        [],
    )


def test_load_audio_matches_files_by_name(spark, land, tmp_path):
    contents = {
        "_a": b"\0\xff",
        "-a": b"dash",
        "_A": b"upper",
        "a.b/c %:é": b"odd",
        "empty": b"",
    }
    file_names = evaluate_column_function(
        spark, lambda video_id: audio_file_name(video_id, F.lit(2), "m4a"), contents
    )
    for file_name, content in zip(file_names, contents.values(), strict=True):
        (tmp_path / file_name).write_bytes(content)
    (tmp_path / "stream3.lost.m4a").write_bytes(b"a later stream")
    (tmp_path / "stream2._A.part").write_bytes(b"up")
    (tmp_path / "streams.txt").write_bytes(b"no audio file")

    streams = [
        (video_id, n, n > 1, None)
        for video_id in [*contents, "lost"]
        for n in (1, 2, 3)
    ]
    data_dir = land(media_streams=[*streams, ("mute", 2, False, None)])
    assert collect_sorted_rows(
        loading.load_audio(spark, data_dir, audio_dir=str(tmp_path))
    ) == [
        (
            (video_id, 2, "loaded", len(content), hashlib.sha256(content).hexdigest())
            if content
            else (video_id, 2, "download_failed", None, None)
        )
        for video_id, content in sorted({**contents, "lost": None}.items())
    ]
