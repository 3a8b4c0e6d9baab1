import duckdb
import pytest

from listingworks.llm import queries, queries_sql
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.exact_duplicates,
            queries_sql.EXACT_DUPLICATES,
            id="exact_duplicates",
        ),
        pytest.param(
            queries.near_duplicates, queries_sql.NEAR_DUPLICATES, id="near_duplicates"
        ),
        pytest.param(
            queries.nearest_vectors, queries_sql.NEAREST_VECTORS, id="nearest_vectors"
        ),
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        assert_same_rows(
            query(spark, sample_dir), connection.sql(sql).to_arrow_table().to_pylist()
        )
