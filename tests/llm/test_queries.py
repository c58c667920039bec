import re

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from starmill.llm import queries
from starmill.llm.vocabulary import get_tokenizer_path
from starmill.statements import read_statement
from tests.llm.support import sorted_tuples, with_clashing_columns

# Matches the synthetic credentials in the sample corpus.
CREDENTIAL_PATTERN = re.compile(
    r'AKIA[A-Z0-9]{16}|password=[0-9a-f]{18}|token = "[0-9a-f]{40}"', re.IGNORECASE
)


@pytest.mark.parametrize(
    "query", [queries.exact_dedup, queries.url_filter, queries.substring_dedup]
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as conn:
        for table in ("documents", "pages"):
            conn.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        assert sorted_tuples(query(spark, sample_dir)) == sorted_tuples(
            conn.sql(read_statement(query)).fetchall()
        )


def test_detects_all_credentials_without_false_positives(spark, large_dir):
    texts = dict(
        queries.read_table(spark, large_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    secret_counts = dict(
        queries.secret_findings(spark, large_dir)
        .select("doc_id", "n_secrets")
        .collect()
    )
    assert secret_counts == {
        doc_id: len(CREDENTIAL_PATTERN.findall(text)) for doc_id, text in texts.items()
    }


def test_pipeline_applies_every_stage(spark, sample_dir, tmp_path):
    docs, labels = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    unique_texts_df = (
        docs.groupBy("text").count().filter("count = 1 AND length(text) > 3000")
    )
    quality_docs = (
        docs.join(unique_texts_df, "text")
        .join(labels.filter("quality = 1"), "doc_id")
        .orderBy("doc_id")
        .take(3)
    )
    # Synthetic rows: an exact duplicate, a near duplicate, low-quality text, a credential and null/empty edge cases.
    injected_texts = {
        5001: quality_docs[0]["text"],
        5002: f"{quality_docs[1]['text']} and more",
        5003: quality_docs[2]["text"].replace(" ", "$$$ "),
        5004: f"{quality_docs[2]['text'][:1500]} password=4be81c07d92fa6e351",
        5005: None,
        None: "",
    }
    injected_df = spark.createDataFrame(
        [(*row, None, None, None) for row in [*injected_texts.items()] * 2], docs.schema
    )
    with_clashing_columns(docs.union(injected_df)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    token_ids_by_doc = {}
    for piece in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        token_ids_by_doc.setdefault(piece["doc_id"], []).extend(
            np.frombuffer(piece["ids"], "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.PACKING_TOKENIZER))
    packed_texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert {5001, quality_docs[1]["doc_id"]} <= set(packed_texts) and not {
        quality_docs[0]["doc_id"],
        5002,
        5003,
    } & set(packed_texts)
    assert packed_texts[5004] == f"{quality_docs[2]['text'][:1500]} password=[SECRET]"
    assert len(packed_texts) > 0.7 * docs.count() and not any(
        map(CREDENTIAL_PATTERN.search, packed_texts.values())
    )


def test_pipeline_handles_empty_corpus(spark, sample_dir, tmp_path):
    for name in ("documents", "labels"):
        queries.read_table(spark, sample_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
