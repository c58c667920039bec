import random

import pytest

from starmill.llm.digest_array import build_digest_array
from starmill.llm.urls import index_url_rules, apply_url_rules
from starmill.operators.frames import create_local_df
from tests.llm.support import CLASHING_NAMES, sorted_tuples, with_clashing_columns

RULES = [
    ("Example.org", None, "block"),
    ("docs.example.org", "/", "allow"),
    ("example.org", "/é/", "allow"),
    ("both.test", "/", "allow"),
    ("both.test", "/", "block"),
    ("a.tie.test", "/", "allow"),
    ("tie.test", "/xy", "block"),
    (None, "/", "block"),
    ("ignored.test", "/", None),
]


def rule_table(spark, rules):
    return create_local_df(
        spark, rules, {"host": "string", "path": "string", "verdict": "string"}
    )


def url_table(spark, urls):
    return create_local_df(spark, zip(urls), {"url": "string"})


def test_url_rules_match_hand_computed_results(spark):
    deep_host = "a." * 100_000 + "example.org"
    expected = [
        ("https://EXAMPLE.org", "example.org", "", "example.org", "block"),
        (
            "https://x.docs.example.org/A?b=/c",
            "x.docs.example.org",
            "/A",
            "docs.example.org/",
            "allow",
        ),
        ("https://docs.example.org?/", "docs.example.org", "", "example.org", "block"),
        (
            "http://example.org/é/1#top",
            "example.org",
            "/é/1",
            "example.org/é/",
            "allow",
        ),
        ("http://notexample.org/", "notexample.org", "/", None, "allow"),
        ("http://É.test/?to=http://example.org", "É.test", "/", None, "allow"),
        ("http://both.test/", "both.test", "/", "both.test/", "block"),
        ("http://a.tie.test/xy", "a.tie.test", "/xy", "a.tie.test/", "allow"),
        ("http://ignored.test/", "ignored.test", "/", None, "allow"),
        (f"http://{deep_host}/", deep_host, "/", "example.org", "block"),
        *[
            (url, "", "", None, "allow")
            for url in ("example.org/", "", "://", None, None)
        ],
    ]
    rule_index = index_url_rules(rule_table(spark, RULES))
    assert sorted_tuples(
        apply_url_rules(url_table(spark, [row[0] for row in expected]), rule_index)
    ) == sorted_tuples(expected)


@pytest.mark.parametrize("digest_bits", [3, 64])
def test_digest_collisions_do_not_affect_verdicts(spark, digest_bits):
    rng = random.Random(6)

    def random_host_and_path() -> tuple[str, str]:
        return ".".join(rng.choices("abcd", k=rng.randint(1, 4))), "/" + "".join(
            rng.choices("xyz", k=rng.randrange(5))
        )

    verdicts = {
        random_host_and_path(): rng.choice(("allow", "block")) for _ in range(150)
    }
    expected = {}
    for host, path in (random_host_and_path() for _ in range(600)):
        matching_rules = [
            rule
            for rule in verdicts
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        expected[f"http://{host}{path}"] = (
            longest_match and "".join(longest_match),
            verdicts.get(longest_match, "block"),
        )
    rule_index = index_url_rules(
        rule_table(spark, [(*rule, verdict) for rule, verdict in verdicts.items()]),
        digest_bits,
    )
    rows = apply_url_rules(
        url_table(spark, expected), rule_index, default="block"
    ).collect()
    assert {row["url"]: (row["rule"], row["verdict"]) for row in rows} == expected


def test_large_digest_array_is_sharded(spark):
    digest_array = build_digest_array(
        spark.range(500).selectExpr("string(id) AS key", "id AS value"),
        shard_bytes=3000,
    )
    assert len(digest_array.shards) > 2
    assert digest_array.get([str(n).encode() for n in range(700)]) == {
        str(n).encode(): n for n in range(500)
    }


def test_shards_are_written_on_executors_and_may_be_empty(spark, monkeypatch):
    entries_df = spark.range(500).selectExpr("string(id) AS key", "id AS value")
    for method_name in ("toArrow", "toPandas", "toLocalIterator"):
        monkeypatch.setattr(
            type(entries_df),
            method_name,
            lambda *_: pytest.fail("Entries were collected"),
        )
    digest_array = build_digest_array(entries_df, digest_bits=1, shard_bytes=3000)
    assert None in digest_array.shards
    assert digest_array.get([str(n).encode() for n in range(700)]) == {
        str(n).encode(): n for n in range(500)
    }


def test_handles_empty_input_and_extra_columns(spark):
    empty_index = index_url_rules(rule_table(spark, []))
    assert apply_url_rules(url_table(spark, []), empty_index).count() == 0
    pages_df = with_clashing_columns(
        url_table(spark, ["http://a.test/b"]).selectExpr(
            "url", "1 AS host", "2 AS rule"
        )
    )
    assert sorted_tuples(apply_url_rules(pages_df, empty_index)) == [
        ("http://a.test/b", "a.test", None, *CLASHING_NAMES, "/b", "allow")
    ]
