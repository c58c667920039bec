import random

import pytest

from starmill.llm.substrings import remove_duplicate_spans
from tests.llm.support import documents, sorted_tuples, with_clashing_columns, words


def brute_force(texts: list[str | None], window_size: int) -> list[list[bytes]]:
    seen, deduplicated = set(), []
    for text in texts:
        tokens, removed_indices = (text or "").encode().split(), set()
        for start in range(len(tokens) - window_size + 1):
            window = tuple(tokens[start : start + window_size])
            if window in seen:
                removed_indices.update(range(start, start + window_size))
            seen.add(window)
        deduplicated.append(
            [word for index, word in enumerate(tokens) if index not in removed_indices]
        )
    return deduplicated


@pytest.mark.parametrize(
    ("size", "vocabulary"), [(1, 3000), (6, 4), (20, 2), (50, 100)]
)
def test_span_removal_matches_brute_force(spark, size, vocabulary):
    rng = random.Random(size)
    texts = [
        None,
        "",
        " \n",
        "again " * 130,
        "é a\xa0b " * 70,
        " ".join(words(rng, 40_000, vocabulary)),
    ]
    word_pool = words(rng, 300, vocabulary)
    for _ in range(150):
        starts = rng.choices(range(len(word_pool)), k=3)
        doc_words = [
            word
            for start in starts
            for word in word_pool[start : start + rng.randrange(2 * size + 9)]
            + words(rng, 1)
        ]
        texts.append(
            "".join(word + rng.choice((" ", " ", "\n", "\t\r ")) for word in doc_words)
        )
        word_pool += doc_words
    rng.shuffle(texts)
    rows = (
        remove_duplicate_spans(documents(spark, enumerate(texts)), size)
        .orderBy("doc_id")
        .collect()
    )
    expected = brute_force(texts, size)
    tokenized_docs = [(text or "").encode().split() for text in texts]
    assert [row["text"].encode().split() for row in rows] == expected
    assert [(row["n_words"], row["n_words"] - row["n_removed"]) for row in rows] == [
        (len(before), len(after))
        for before, after in zip(tokenized_docs, expected, strict=True)
    ]
    for row in rows:
        for start, end, source_id, source_start in row["repeats"]:
            assert end - start >= size and (source_id, source_start) < (
                row["doc_id"],
                start,
            )
            assert (
                tokenized_docs[row["doc_id"]][start:end]
                == tokenized_docs[source_id][source_start : source_start + end - start]
            )


def test_removes_passage_as_one_maximal_span_and_preserves_formatting(spark):
    passage = " ".join(words(random.Random(5), 200))
    docs = documents(
        spark, [(1, f"a b c {passage} d"), (2, f"Title\n\n{passage}\nthe  end")]
    )
    second_doc = remove_duplicate_spans(docs).filter("doc_id = 2").first()
    assert second_doc["text"] == "Title\n\nthe  end"
    assert [tuple(span) for span in second_doc["repeats"]] == [(1, 201, 1, 3)]


def test_handles_null_and_duplicate_ids_and_extra_columns(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (None, "a b c"),
        (2, "x a b c"),
        (2, "x a b c"),
        (2, "p q r s t"),
        (3, None),
    ]
    cleaned_df = remove_duplicate_spans(
        with_clashing_columns(documents(spark, rows)), 3
    ).select("doc_id", "text")
    assert sorted_tuples(cleaned_df) == sorted_tuples(
        [*rows[:3], (2, "x "), (2, "x "), (2, "p q r s t"), (3, "")]
    )


def test_handles_empty_input_and_text_shorter_than_window(spark):
    assert remove_duplicate_spans(documents(spark, [])).count() == 0
    assert sorted_tuples(remove_duplicate_spans(documents(spark, [(1, "short")]))) == [
        (1, "short", 1, 0, [])
    ]
