"""Tests for column expressions on hand-picked values."""

import hashlib
import json
from collections import Counter
from datetime import date
from functools import partial

from pyspark.sql.functions import struct

from lakelens.functions import arrays, cells, json_text, numbers, text, times, vectors
from tests.support import evaluate, utc


def assert_maps(spark, column_fn, data_type, cases) -> None:
    cases = list(cases.items()) if isinstance(cases, dict) else cases
    inputs = [value for value, _ in cases]
    assert list(zip(inputs, evaluate(spark, column_fn, data_type, inputs))) == cases


def test_integer_parsing_strips_commas_and_truncates_decimals(spark):
    valid = {
        "1,234": 1234,
        " 12.7\t": 12,
        "-3.9": -3,
        "+5": 5,
        "007": 7,
        "2,147,483,647": 2**31 - 1,
    }
    invalid = [
        "",
        "-",
        "1e3",
        "#N/A",
        "3,000,000,000",
        "9" * 60,
        "１２",
        "1 2",
        "5\u00a0",
        ".5",
        None,
    ]
    assert_maps(
        spark,
        partial(cells.whole_number, data_type="int"),
        "string",
        valid | dict.fromkeys(invalid),
    )


def test_month_labels_are_normalized_or_left_unchanged(spark):
    normalized = {
        "25. 07. 31": "2025-07",
        "25.7.1": "2025-07",
        "2025-7": "2025-07",
        "25.13.1": "2025-13",
    }
    unchanged = ["n/a", "", " 25. 7. 1", "25.7.1\n", "2025. 7. 3", None]
    assert_maps(
        spark, cells.month_label, "string", normalized | dict(zip(unchanged, unchanged))
    )


def test_sheet_date_requires_full_match_and_valid_date(spark):
    valid = {
        "25. 7. 3": date(2025, 7, 3),
        "24.02.29": date(2024, 2, 29),
        "2024-3-9": date(2024, 3, 9),
    }
    invalid = [
        "25. 2. 30",
        "2025. 7. 3",
        " 2024-03-09",
        "2024-03",
        "2024-03-09T00",
        "0000-01-01",
        "",
        None,
    ]
    assert_maps(spark, cells.sheet_date, "string", valid | dict.fromkeys(invalid))


def test_boolean_parsing_trims_only_spaces(spark):
    assert_maps(
        spark,
        cells.yes_or_no,
        "string",
        {" Y ": True, "0": False, "true\t": None, "maybe": None},
    )


def test_timestamps_are_converted_to_utc_and_truncated_to_milliseconds(spark):
    valid = {
        "2025-01-01T09:00:00+09:00": utc("2025-01-01T00:00:00"),
        "2025-01-01T00:00:00": utc("2025-01-01T00:00:00"),
        "2025-01-01T00:00:00.1239999999Z": utc("2025-01-01T00:00:00.123"),
        "1969-12-31T23:59:59.9995-00:30": utc("1970-01-01T00:29:59.999"),
    }
    invalid = [
        "2025-02-30T10:00:00Z",
        "2025-01-01T24:00:00Z",
        "2025-01-01 00:00:00",
        "2025-01-01",
        "now",
        "",
    ]
    assert_maps(spark, times.iso_timestamp, "string", valid | dict.fromkeys(invalid))


def test_whole_and_fractional_days_between_timestamps(spark):
    def compute_durations(span):
        return struct(
            times.whole_days(span[0], span[1]), times.fractional_days(span[0], span[1])
        )

    spans = [
        [utc("2025-01-01T23:00"), utc("2025-01-02T01:00")],
        [utc("2025-10-15T00:00"), utc("2025-10-16T03:12:44")],
        [utc("2025-01-02T00:07:12"), utc("2025-01-01T00:00")],
        [utc("2025-01-01T00:00"), None],
    ]
    actual = [
        tuple(row.values())
        for row in evaluate(spark, compute_durations, "array<timestamp>", spans)
    ]
    assert actual == [(0, 0.08), (1, 1.13), (-1, -1.01), (None, None)]


def test_period_ends_at_start_of_last_day_by_default(spark):
    march = times.Period(date(2025, 3, 1), date(2025, 3, 31))
    timestamps = [
        utc(t)
        for t in (
            "2025-02-28T23:59",
            "2025-03-31T00:00",
            "2025-03-31T09:00",
            "2025-04-01T00:00",
        )
    ]
    assert evaluate(spark, march.holds_instant, "timestamp", timestamps) == [
        False,
        True,
        False,
        False,
    ]
    is_in_full_month = times.Period(
        march.first, march.last, whole_last_day=True
    ).holds_instant
    assert evaluate(spark, is_in_full_month, "timestamp", timestamps) == [
        False,
        True,
        True,
        False,
    ]


def test_ratio_rounds_half_away_from_zero_without_precision_loss(spark):
    cases = [
        ([201, 200], 1.01),
        ([-201, 200], -1.01),
        ([1, 3], 0.33),
        ([201 * 10**16 - 1, 200 * 10**16], 1.0),
    ]
    assert_maps(
        spark,
        lambda pair: numbers.rounded_ratio(pair[0], pair[1]),
        "array<bigint>",
        cases,
    )


def test_names_are_normalized_deduplicated_and_sorted(spark):
    assert_maps(
        spark,
        arrays.name_set,
        "array<string>",
        [([" B", "a", None, "b ", " "], ["a", "b"]), (None, [])],
    )


def test_tokens_are_runs_of_word_characters(spark):
    cases = {
        "SPF 설정 #12, @eng_1": ["spf", "설정", "#12", "@eng_1"],
        "Étion": ["tion"],
        "!!!": [],
        None: [],
    }
    assert_maps(spark, text.tokens, "string", cases)


def test_sparse_vectors_count_md5_indices(spark):
    words = [f"w{n % 700}" for n in range(1000)]
    counts = Counter(
        int(hashlib.md5(word.encode()).hexdigest(), 16) % 10**6 for word in words
    )
    cases = {
        "SPF spf #12": {"indices": [524478, 955897], "weights": [2.0, 1.0]},
        "w85 w772": {"indices": [971004], "weights": [2.0]},
        None: {"indices": [], "weights": []},
        " ".join(words): {
            "indices": sorted(counts),
            "weights": [counts[i] for i in sorted(counts)],
        },
    }
    assert_maps(spark, text.sparse_vector, "string", cases)


def test_previews_are_single_line_trimmed_and_truncated(spark):
    cases = {
        "\u3000a\nb ": "a b",
        "가" * 200: "가" * 200,
        "😀" * 199 + " z": "😀" * 199 + "...",
        None: "",
    }
    assert_maps(spark, text.preview, "string", cases)


def test_token_estimate_gives_hangul_double_weight(spark):
    cases = {
        None: 0,
        "": 0,
        "a": 1,
        "abcd": 2,
        "가나다라": 3,
        "😀😀😀": 1,
        "메일 용량 초과 알림": 5,
    }
    assert_maps(spark, text.estimated_model_tokens, "string", cases)


def test_is_json_object_accepts_only_a_single_strict_object(spark):
    valid = ["{}", ' {"a": [1, {"b": null}]}\r', '{"a":1,"a":2}', '{"_seal": [1]}']
    invalid = [
        '{"a":1} x',
        "{}{}",
        '{},"b":1',
        "{}] x",
        "{}}",
        "{'a':1}",
        '{"a":NaN}',
        '{"a":1,}',
        "[{}]",
        "",
        None,
    ]
    invalid += [
        "{},{}",
        "{},",
        "null",
        "7",
        '""',
        '"{}"',
        '{"a":"\t"}',
        '{"a":01}',
        "\ufeff{}",
    ]
    assert_maps(
        spark,
        json_text.is_json_object,
        "string",
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_json_whitespace_normalization_preserves_string_literals(spark):
    values = [
        {"q": 'a,b: "c"\\', "n": [1, {"k": "가  나"}], "e": {}},
        {"long": 'x\\"' * 50_000, "z": 0},
    ]
    cases = [
        (json.dumps(v, indent=2, ensure_ascii=False), json.dumps(v, ensure_ascii=False))
        for v in values
    ]
    assert_maps(spark, json_text.respaced, "string", cases)


def test_usable_vector_requires_expected_dimension_and_finite_values(spark):
    invalid = [
        None,
        [],
        [1.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
        [float("-inf"), 0.0],
    ]
    actual = evaluate(
        spark,
        partial(vectors.is_usable_vector, dim=2),
        "array<float>",
        [[0.0, -1.0], *invalid],
    )
    assert actual == [True] + [False] * len(invalid)
