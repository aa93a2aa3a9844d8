import io
import json
from urllib.error import URLError

from ledgerhound.jobs import commentary
from ledgerhound.sources import language_model
from ledgerhound.sources.language_model import ChatEndpoint
from tests.support import read_json_parts, read_table_rows, write_tables

# Synthetic responses: (body, expected error, expected content).
RESPONSE_CASES = [
    (None, "invalid_json", None),
    (" ", "invalid_json", None),
    ('{"content": "a"} trailing', "invalid_json", None),
    ('{"content": "cut off', "invalid_json", None),
    ('["content"]', "invalid_json", None),
    ("503", "invalid_json", None),
    ('{"content": NaN}', "invalid_json", None),
    ('{"a":' + "[" * 200_000, "invalid_json", None),
    ('{"content": "a", "error": null}', "reported", None),
    ('{"content": [{"type": "text", "text": "a"}, "b"]}', "bad_shape", None),
    ('{"content": [{"type": "text", "text": null}]}', "bad_shape", None),
    ('{"completion": null}', "bad_shape", None),
    ('{"message": "later"}', "bad_shape", None),
    ('{"message": {"content": 7}}', "bad_shape", None),
    (' {"content": " a "}\n', None, " a "),
    ('{"content": "a", "content": "b"}', None, "b"),
    ('{"content": []}', None, ""),
    (
        '{"content": [{"type": "text"}, {"type": "Text", "text": 1}, {"type": "text", "text": "b"}]}',
        None,
        "\nb",
    ),
    ('{"content": null, "completion": "a"}', None, "null"),
    ('{"content": {"z": 1.5, "error": "\\u5e33"}}', None, '{"error":"帳","z":1.5}'),
    ('{"message": 1, "completion": "a"}', None, "a"),
    ('{"message": {}}', None, ""),
    ('{"b": [true], "Content": "a"}', None, '{"Content":"a","b":[true]}'),
    ('{"content": "\\ud83d\\udcc9 \\ud83d"}', None, "📉 \N{REPLACEMENT CHARACTER}"),
]
# (content, character count, token count, positive keyword count, negative keyword count, score, sentiment)
STATISTICS_CASES = [
    ("優點 ok\n風險風險", 10, 11, 1, 1, 0.0, "中性"),
    ("abc", 3, 1, 0, 0, 0.0, "中性"),
    ("失敗", 2, 3, 0, 1, -1.0, "負面"),
    ("成功 a", 4, 4, 1, 0, 1.0, "正面"),
    ("有利便利問題", 6, 9, 2, 1, 1 / 3, "正面"),
    ("𠮷㐀📉优点優 點", 8, 8, 0, 0, 0.0, "中性"),
    ("", 0, 0, 0, 0, 0.0, "中性"),
    ("x" * 50_000 + "錯誤", 50_002, 25_003, 0, 1, -1.0, "負面"),
]


def write_responses_table(data_dir, bodies):
    rows = [
        {"response_id": response_id, "body": body}
        for response_id, body in enumerate(bodies)
    ]
    return write_tables(data_dir, llm_responses=rows * 2)


def test_extracts_content_or_error_for_each_response_format(spark, tmp_path):
    extracted_df = commentary.extract_response_content(
        spark, write_responses_table(tmp_path, [body for body, _, _ in RESPONSE_CASES])
    )
    assert [row[1:] for row in sorted(extracted_df.collect())] == [
        case[1:] for case in RESPONSE_CASES
    ]


def test_analyze_responses_computes_expected_statistics(spark, tmp_path):
    data_dir = write_responses_table(
        tmp_path, [json.dumps({"content": case[0]}) for case in STATISTICS_CASES]
    )
    assert [
        row[2:-1]
        for row in sorted(commentary.analyze_responses(spark, data_dir).collect())
    ] == STATISTICS_CASES


def test_analyze_responses_deduplicates_and_writes_json(spark, sample_dir, tmp_path):
    bodies_by_id = {
        row["response_id"]: row["body"]
        for row in read_table_rows(sample_dir, "llm_responses")
    }
    analyses = commentary.analyze_responses(spark, sample_dir, tmp_path).collect()
    records_by_id = {
        record["response_id"]: record
        for record in read_json_parts(tmp_path / "response_analyses")
    }
    assert len(analyses) == len(records_by_id) == len(bodies_by_id)
    for row in analyses:
        record = records_by_id[row.response_id]
        assert (
            row.raw_response == record["raw_response"] == bodies_by_id[row.response_id]
        )
        if row.error:
            assert set(row[2:-1]) == {None}
            assert record["sentiment_analysis"] is None
        else:
            assert row.token_count == int(
                sum(
                    1.5 if 0x4E00 <= ord(char) <= 0x9FFF else 0.5
                    for char in row.content
                )
            )
            fields = ("sentiment", "score", "positive_count", "negative_count")
            assert record["sentiment_analysis"] == {name: row[name] for name in fields}


def test_commentary_sends_only_aggregates_and_saves_response(
    spark, tiny_dir, tmp_path, monkeypatch
):
    requests = []

    def fake_urlopen(request, timeout):
        requests.append(request)
        # This response and the URL and API key below are dummy test values.
        return io.BytesIO(
            json.dumps({"content": [{"type": "text", "text": "召回率有問題"}]}).encode()
        )

    monkeypatch.setattr(language_model, "urlopen", fake_urlopen)
    endpoint = ChatEndpoint(
        "https://model.invalid/chat", {"Authorization": "made-up"}, {"model": "any"}
    )
    (analysis,) = commentary.evaluation_commentary(
        spark, tiny_dir, endpoint, tmp_path
    ).collect()

    (request,) = requests
    prompt = json.loads(request.data)["messages"][0]["content"]
    report = json.loads((tmp_path / "evaluation_results.json").read_text("utf-8"))
    assert f"F1 {report['metrics']['f1_score']:.4f}" in prompt
    assert not any(
        row["acct_nbr"] in prompt for row in read_table_rows(tiny_dir, "saved_risk")
    )
    assert request.get_header("Authorization") == "made-up"
    assert (analysis.content, analysis.sentiment) == ("召回率有問題", "負面")
    assert [
        record["content"] for record in read_json_parts(tmp_path / "commentary")
    ] == ["召回率有問題"]


def test_failed_request_returns_error_response(monkeypatch):
    def failing_urlopen(request, timeout):
        raise URLError("unreachable")

    monkeypatch.setattr(language_model, "urlopen", failing_urlopen)
    assert (
        "unreachable"
        in json.loads(ChatEndpoint("https://model.invalid/chat")("figures"))["error"]
    )
