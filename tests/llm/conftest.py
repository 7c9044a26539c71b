"""Corpus fixtures and a session that exercises partition and batch boundaries on small data."""

import pytest
from hypothesis import HealthCheck, settings

from tests.llm.corpora import make_edge_case_documents, write_corpus

# Keep Hypothesis runs deterministic and independent of machine load.
settings.register_profile(
    "repeatable",
    derandomize=True,
    deadline=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("repeatable")

EDGE_CASE_URLS = (
    None,
    "",
    "no-scheme.net/",
    "://",
    "http://A.NET",
    "http://a.net/",
    "http://a.net?x=/",
    "http://internet/",
    "x://example.NET/en/#f",
    "http://example.net/EN/",
    "http://É.org/fr/a\nb",
    "http://a.example.com/de/?u=http://b.org/fr/",
    "http://" + "a." * 5000 + "net/" + "p" * 50_000,
)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    """A corpus of `make_edge_case_documents`, null labels, edge-case URLs and benchmark items."""
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        make_edge_case_documents(),
        labels=[(-3, 1), (0, None), (1, 0), (3, 0), (999, 1), (None, 1)],
        benchmark=[(0, None), (1, ""), (2, "one"), (None, "a b c d e a b c d e")],
        pages=enumerate(EDGE_CASE_URLS),
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    """A corpus directory whose tables have no rows."""
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(scope="session")
def spark_in_pieces(spark):
    """A session with auto-broadcast disabled, several shuffle partitions and tiny Arrow batches."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "23")
    return session
