"""Test that the corpus operators return the same results when shuffle output is lost during a job."""

from instar.llm import queries
from instar.llm.queries_sql import EMBEDDING_DUPLICATES
from tests.helpers import to_multiset
from tests.llm.brute_force import run_corpus_sql
from tests.test_lost_executors import losing_shuffle_output


def test_shuffle_loss_does_not_drop_or_double_count_edges(spark, sample_dir):
    expected = to_multiset(run_corpus_sql(sample_dir, EMBEDDING_DUPLICATES))
    with losing_shuffle_output(spark) as losses:
        while len(losses) < 2:
            assert (
                to_multiset(queries.embedding_duplicates(spark, sample_dir)) == expected
            )


def test_packing_is_deterministic_under_shuffle_loss(spark, sample_dir, tokenizer_dir):
    expected = to_multiset(queries.packed_documents(spark, sample_dir))
    with losing_shuffle_output(spark) as losses:
        while len(losses) < 2:
            assert to_multiset(queries.packed_documents(spark, sample_dir)) == expected
