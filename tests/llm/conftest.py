import pytest

from tests.llm.corpora import (
    with_conflicting_columns,
    create_docs_df,
    generate_labelled_corpus,
    make_edge_case_rows,
    write_corpus,
)


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(
        create_docs_df(spark, reversed(make_edge_case_rows()))
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_docs_df(spark, [])


@pytest.fixture(scope="session")
def labelled_dir(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("labelled"), *generate_labelled_corpus(600)
    )
