"""Test that operators that index, sample or shuffle rows are deterministic under task retries."""

from functools import partial

import pytest
from pyspark import TaskContext

from panelspark.llm.near_duplicates import near_duplicate_groups
from panelspark.llm.repeated_spans import remove_repeated_spans
from panelspark.llm.sharding import assign_shards
from tests.llm.corpora import create_docs_df, make_edge_case_rows


def inject_task_failures(docs_df):
    """Fail each task's first attempt after it emits all rows, then reverse the rows of each batch on retry."""

    def fail_first_attempt(batches):
        if TaskContext.get().attemptNumber() == 0:
            yield from batches
            raise OSError("lost by the test")
        yield from (batch[::-1] for batch in batches)

    return docs_df.mapInArrow(fail_first_attempt, docs_df.schema)


@pytest.mark.parametrize(
    "operator",
    [
        near_duplicate_groups,
        remove_repeated_spans,
        partial(assign_shards, weights=[1, 2, 1]),
    ],
    ids=["near_duplicates", "repeated_spans", "sharding"],
)
def test_task_retries_do_not_change_results(spark, operator):
    docs_df = create_docs_df(spark, make_edge_case_rows())
    assert sorted(
        map(repr, operator(inject_task_failures(docs_df)).collect())
    ) == sorted(map(repr, operator(docs_df).collect()))
