"""The attribution jobs agree with independent DuckDB statements of their results."""

import pytest

from clickcredit.plans import attribution as P
from tests.oracle import assert_same, duck

CASES = [
    (P.attribute_checkouts_backfill, P.ATTRIBUTE_CHECKOUTS_BACKFILL_SQL),
    (P.attribute_checkouts_per_checkout, P.ATTRIBUTE_CHECKOUTS_PER_CHECKOUT_SQL),
    (P.attributed_revenue_by_product, P.ATTRIBUTED_REVENUE_BY_PRODUCT_SQL),
    (P.latest_attributions, P.LATEST_ATTRIBUTIONS_SQL),
    (P.join_checkouts_to_clicks, P.JOIN_CHECKOUTS_TO_CLICKS_SQL),
    (P.attribution_lookback_sweep, P.ATTRIBUTION_LOOKBACK_SWEEP_SQL),
    (P.attribution_daily_summary, P.ATTRIBUTION_DAILY_SUMMARY_SQL),
    (P.unattributed_checkouts, P.UNATTRIBUTED_CHECKOUTS_SQL),
    (P.attribution_candidate_fanout, P.ATTRIBUTION_CANDIDATE_FANOUT_SQL),
    (P.attribution_by_payment_method, P.ATTRIBUTION_BY_PAYMENT_METHOD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, mid_dir, job, sql):
    assert_same(job(spark, mid_dir), duck(mid_dir), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle_on_odd_rows(spark, odd_dir, job, sql):
    """The odd tables hold NULLs, repeated rows and repeated keys."""
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)
