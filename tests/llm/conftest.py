from itertools import count

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, make_random_text, table


@pytest.fixture(scope="session")
def docs(spark):
    """Return a factory that builds a documents DataFrame from tuples."""
    return lambda rows: spark.createDataFrame(table(list(rows)))


@pytest.fixture(scope="session")
def corpus(tmp_path_factory):
    """Return a factory that writes document tuples to Parquet and returns the data directory."""
    corpus_ids = count()

    def write_corpus(rows):
        corpus_dir = tmp_path_factory.mktemp(f"corpus-{next(corpus_ids)}")
        pq.write_table(table(list(rows)), corpus_dir / "documents.parquet")
        return str(corpus_dir)

    return write_corpus


@pytest.fixture(scope="session")
def odd_dir(corpus):
    texts = [*EDGE_CASE_TEXTS, make_random_text(30_000, "long"), *EDGE_CASE_TEXTS]
    return corpus((n, text, (None, "a", "b")[n % 3]) for n, text in enumerate(texts))


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    """Parametrize a test over the sample corpus and the edge-case corpus."""
    return request.getfixturevalue(request.param)
