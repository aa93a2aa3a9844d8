import random
from datetime import date, datetime, timedelta

import pytest

from ledgerhound.llm.url_filter import flag_blocked_captures, build_validity_intervals
from tests.llm.support import with_clashing_columns


def date_from_offset(offset):
    return None if offset is None else date(2024, 1, 1) + timedelta(offset)


def make_blocklist_df(spark, rows):
    schema = "list_name string, pattern string, action string, listed_on date, expires_on date"
    return spark.createDataFrame(
        [
            (*row[:3], date_from_offset(row[3]), date_from_offset(row[4]))
            for row in rows
        ],
        schema,
    )


def make_captures_df(spark, rows):
    return spark.createDataFrame(
        [(url, date_from_offset(offset)) for url, offset in rows],
        "url string, fetched_at date",
    )


def reference_is_blocked(history, url, fetch_day):
    """Return whether a URL is blocked as of ``fetch_day`` by replaying every matching blocklist entry."""
    host, _, path = url.partition("/")
    latest_entries = {}
    for list_name, pattern, action, start, end in history:
        domain, _, prefix = pattern.partition("/")
        if (
            start <= fetch_day
            and f".{host}".endswith(f".{domain}")
            and (not prefix or f"{path}/".startswith(f"{prefix}/"))
        ):
            entry = (start, ["block", "allow", "remove"].index(action), end or 999)
            key = (domain.count("."), pattern.count("/"), list_name)
            latest_entries[key] = max(latest_entries.get(key, entry), entry)
    active = [
        (*key[:2], action)
        for key, (_, action, end) in latest_entries.items()
        if action < 2 and fetch_day < end
    ]
    return bool(active) and max(active)[2] == 0


def test_builds_disjoint_validity_intervals(spark):
    history = [
        ("block", 1, None),
        ("remove", 5, None),
        ("block", 8, 30),
        ("block", 12, 14),
        ("ALLOW", 20, None),
    ]
    invalid_rows = [
        ("a", None, "block", 1, None),
        ("a", "x.test", None, 1, None),
        ("a", "x.test", "block", None, None),
    ]
    rows = [
        ("a", "https://*.Bad.test./x/", *entry) for entry in history * 2
    ] + invalid_rows
    expected = [
        ("block", 1, 5),
        ("block", 8, 12),
        ("block", 12, 14),
        ("allow", 20, None),
    ]
    actual = (
        build_validity_intervals(make_blocklist_df(spark, rows))
        .orderBy("valid_from")
        .collect()
    )
    assert actual == [
        ("a", "bad.test/x", action, date_from_offset(start), date_from_offset(end))
        for action, start, end in expected
    ]


@pytest.mark.usefixtures("as_if_large")
def test_blocked_flags_match_blocklist_replay(spark):
    rng = random.Random(4)
    hosts = ["a.test", "www.a.test", "x.www.a.test", "ba.test", "c.example"]
    urls = [
        host + path for host in hosts for path in ("", "/p", "/p/q", "/pq", "/p/q/r")
    ]
    history = [
        (
            rng.choice("xy"),
            rng.choice(urls),
            rng.choice(["block", "block", "allow", "remove"]),
            start,
            end,
        )
        for start in rng.choices(range(1, 20), k=120)
        for end in [rng.choice([None, start + rng.randrange(8)])]
    ]
    rows = [(url, fetch_day) for url in urls for fetch_day in range(25)] + [
        ("a.test/p", 9)
    ] * 400
    result = flag_blocked_captures(
        make_captures_df(spark, rows), make_blocklist_df(spark, history)
    ).collect()
    assert len(result) == len(rows)
    assert all(
        row.blocked
        == reference_is_blocked(
            history, row.url, (row.fetched_at - date_from_offset(0)).days
        )
        for row in result
    )
    assert {row.blocked for row in result} == {True, False}


def test_blocks_url_variants_and_allows_edge_case_rows(spark):
    blocked_urls = [
        "HTTP://user:pw@WWW.Bad.Test.:8080/a?b#c",
        "//bad.test",
        " bad.test?x",
        f"bad.test{'/long' * 20_000}",
    ]
    allowed_urls = [
        None,
        "",
        "::",
        "http://bad.test@good.test/",
        "good.test/bad.test",
        "notbad.test",
        "http://[::1]/",
    ]
    rows = [(url, datetime(2024, 3, 1, 12)) for url in blocked_urls + allowed_urls] + [
        ("bad.test", None)
    ]
    captures_df = with_clashing_columns(
        spark.createDataFrame(rows, "url string, fetched_at timestamp"),
        "capture",
        "pattern",
    )
    result = flag_blocked_captures(
        captures_df, make_blocklist_df(spark, [(None, "bad.test", "block", 0, None)])
    ).collect()
    assert len(result) == len(rows)
    assert {row.url: row.pattern for row in result if row.blocked} == dict.fromkeys(
        blocked_urls, "bad.test"
    )
    assert {row.capture for row in result} == {"theirs"}


def test_handles_empty_inputs(spark):
    assert (
        flag_blocked_captures(
            make_captures_df(spark, []),
            make_blocklist_df(spark, [("a", "a.test", "block", 0, None)]),
        ).collect()
        == []
    )
    assert (
        not flag_blocked_captures(
            make_captures_df(spark, [("a.test", 1)]), make_blocklist_df(spark, [])
        )
        .first()
        .blocked
    )
