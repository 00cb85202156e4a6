"""Test that exact matches avoid a shuffle when the name lookup is too large to broadcast."""

from unittest.mock import patch

from ledgerline.operators import joins
from ledgerline.queries import common
from ledgerline.runtime import override_session_options
from tests.conftest import TIGHT_LIMITS
from tests.support import assert_same_rows, to_dicts


def test_exact_name_matches_are_not_shuffled(spark, odd_dir):
    expected = to_dicts(common.load_clean_articles(spark, odd_dir).matched)
    with override_session_options(spark, TIGHT_LIMITS):
        articles = common.load_clean_articles(spark, odd_dir)
        assert not articles.names.fits_broadcast
        with patch.object(
            joins, "salted_join", wraps=joins.salted_join
        ) as salted_join_spy:
            assert_same_rows(articles.matched, expected)
    inexact_rows = [row for row in expected if row["match_method"] != "exact"]
    assert (
        0
        < salted_join_spy.call_args.args[0].count()
        <= len(inexact_rows)
        < len(expected)
    )
