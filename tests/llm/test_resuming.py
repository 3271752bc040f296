import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from stagelake.llm.resuming import run_stages
from stagelake.sources.scratch import materialize
from tests.helpers import to_multiset
from tests.llm.corpus import make_documents_df


def even(spark, docs, tables):
    return materialize(docs.filter("doc_id % 2 = 0"))


def small(spark, docs, tables):
    return docs.filter("doc_id < 5")


def failing(spark, docs, tables):
    return docs.filter("if(doc_id = 8, raise_error('made-up outage'), true)")


STAGES = [("even", even), ("small", small)]


@pytest.fixture
def run(spark, tmp_path):
    make_documents_df(spark, [(doc_id, "text") for doc_id in range(10)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.range(0).toDF("doc_id").write.parquet(f"{tmp_path}/labels.parquet")

    def run_pipeline(stages):
        results = run_stages(spark, stages, str(tmp_path), f"{tmp_path}/out")
        return [stage.reused for stage in results], to_multiset(
            results[-1].rows.select("doc_id")
        )

    return run_pipeline


def test_failed_run_resumes_after_last_completed_stage(run):
    with pytest.raises((Py4JJavaError, PySparkException), match="made-up outage"):
        run([("even", even), ("small", failing)])
    assert run(STAGES) == ([True, False], to_multiset(zip([0, 2, 4])))
    assert run(STAGES) == ([True, True], to_multiset(zip([0, 2, 4])))


def test_checkpoints_are_not_reused_when_input_changes(spark, run, tmp_path):
    run(STAGES)
    make_documents_df(spark, [(-2, "late")]).write.mode("append").parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert run(STAGES) == ([False, False], to_multiset(zip([-2, 0, 2, 4])))
    assert run(STAGES[1:]) == ([False], to_multiset(zip([-2, 0, 1, 2, 3, 4])))


def test_empty_stage_output_is_reused(run):
    stages = [("none", lambda spark, docs, tables: docs.limit(0)), *STAGES]
    assert [run(stages), run(stages)] == [
        ([False] * 3, to_multiset([])),
        ([True] * 3, to_multiset([])),
    ]
