import random

import pytest

from starmill.llm.exact_dedup import drop_exact_copies, mark_exact_copies
from tests.llm.support import (
    CLASHING_NAMES,
    documents,
    executed_plan,
    sorted_tuples,
    with_clashing_columns,
)

LONG_TEXT = "é" * 300_000


@pytest.mark.parametrize("prefix_bytes", [1, 256])
def test_duplicate_groups_match_full_text_comparison(
    spark, like_a_cluster, prefix_bytes
):
    rng = random.Random(1)
    texts = [
        None,
        "",
        " ",
        "a",
        "A",
        "a ",
        f"{LONG_TEXT}x",
        f"{LONG_TEXT}y",
        f"{LONG_TEXT}x",
        *["hot"] * 300,
    ]
    texts += ["".join(rng.choices("ab", k=rng.randrange(9))) for _ in range(500)]
    groups = [
        [i for i, other in enumerate(texts) if (other or "") == (text or "")]
        for text in texts
    ]
    docs = documents(spark, enumerate(texts))
    expected = [
        (i, group[-1], len(group), i == group[-1]) for i, group in enumerate(groups)
    ]
    assert sorted_tuples(mark_exact_copies(docs, prefix_bytes)) == sorted_tuples(
        expected
    )
    assert sorted_tuples(drop_exact_copies(docs, prefix_bytes)) == sorted_tuples(
        (i, texts[i]) for i, *_, is_kept in expected if is_kept
    )


def test_handles_null_and_duplicate_ids(spark):
    docs = documents(
        spark, [(1, "x"), (1, "x"), (None, "x"), (1, "y"), (None, "alone")]
    )
    expected = [
        (1, 1, 3, True),
        (1, 1, 3, True),
        (None, 1, 3, False),
        (1, 1, 1, True),
        (None, None, 1, True),
    ]
    assert sorted_tuples(mark_exact_copies(docs)) == sorted_tuples(expected)
    assert sorted_tuples(drop_exact_copies(docs)) == sorted_tuples(
        [(1, "x"), (1, "y"), (None, "alone")]
    )


def test_preserves_extra_columns(spark):
    docs = with_clashing_columns(
        documents(spark, [(1, "x"), (2, "x")]).selectExpr("*", "'old' AS kept")
    )
    assert sorted_tuples(drop_exact_copies(docs)) == [(2, "x", "old", *CLASHING_NAMES)]
    assert sorted_tuples(mark_exact_copies(docs)) == [
        (1, False, *CLASHING_NAMES, 2, 2),
        (2, True, *CLASHING_NAMES, 2, 2),
    ]


@pytest.mark.parametrize("operator", [mark_exact_copies, drop_exact_copies])
def test_handles_empty_input_and_uses_no_python_udfs(spark, operator):
    assert operator(documents(spark, [])).count() == 0
    plan = executed_plan(operator(documents(spark, [(1, "x")])))
    assert "Python" not in plan and "Arrow" not in plan
