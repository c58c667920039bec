import pytest

from starmill.llm.stages import RunMismatchError, run_stages
from tests.llm.support import (
    CLASHING_NAMES,
    documents,
    sorted_tuples,
    with_clashing_columns,
)


@pytest.fixture
def folders(spark, tmp_path) -> tuple[str, str]:
    docs = documents(spark, [(1, "a"), (2, None), (3, "c"), (3, "c"), (None, "")])
    with_clashing_columns(docs).write.parquet(f"{tmp_path}/corpus/documents.parquet")
    return f"{tmp_path}/corpus", f"{tmp_path}/results"


def make_filter_stage(condition: str):
    return lambda spark, docs, data_dir: docs.filter(condition)


def test_failed_run_resumes_after_last_completed_stage(spark, folders):
    failing_stage = make_filter_stage(
        "assert_true(doc_id < 3, 'lost the cluster') IS NULL"
    )
    with pytest.raises(Exception, match="lost the cluster"):
        run_stages(
            spark,
            [("first", make_filter_stage("doc_id > 1")), ("second", failing_stage)],
            *folders,
        )
    resumed_df = run_stages(
        spark,
        [("first", failing_stage), ("second", make_filter_stage("text IS NOT NULL"))],
        *folders,
    )
    assert sorted_tuples(resumed_df) == [(3, "c", *CLASHING_NAMES)] * 2


def test_resume_raises_when_stages_or_input_change(spark, folders):
    stages = [("none", make_filter_stage("false")), ("all", make_filter_stage("true"))]
    assert run_stages(spark, stages, *folders).count() == 0
    with pytest.raises(RunMismatchError):
        run_stages(spark, stages[::-1], *folders)
    documents(spark, [(4, "d")]).write.parquet(
        f"{folders[0]}/documents.parquet", mode="append"
    )
    with pytest.raises(RunMismatchError):
        run_stages(spark, stages, *folders)
