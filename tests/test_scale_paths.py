"""The star built with the strategies used beyond the broadcast bound equals the broadcast build."""

from __future__ import annotations

from starledger.operators.joins import JoinSizing
from starledger.plans.analyses import net_flow_by_year, open_year_cohort_flow
from starledger.plans.ledger import star_from_source
from starledger.plans.reconciliation import balance_drift_rows
from tests.conftest import normalized, table_dir

# Nothing may be broadcast whole; keys with 5% of the rows count as hot.
NO_BROADCAST = JoinSizing(max_broadcast_rows=0, max_broadcast_bytes=0, hot_key_share=0.05, hot_key_min_rows=10)


def test_shuffle_and_hot_key_joins_give_the_same_star(spark, data_root):
    folder = table_dir(data_root, "odd")
    plain = star_from_source(spark, folder)
    split = star_from_source(spark, folder, sizing=NO_BROADCAST)
    cols = plain.fact_transaction.columns
    assert normalized(split.fact_transaction.select(*cols).collect()) == normalized(plain.fact_transaction.collect())
    assert normalized(net_flow_by_year(split).collect()) == normalized(net_flow_by_year(plain).collect())
    assert normalized(open_year_cohort_flow(split).collect()) == normalized(open_year_cohort_flow(plain).collect())
    plan = split.fact_transaction._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan


def test_busy_accounts_in_blocks_give_the_same_drift(spark, data_root):
    star = star_from_source(spark, table_dir(data_root, "odd"))
    whole = normalized(balance_drift_rows(star).collect())
    for sizing in (JoinSizing(hot_key_share=0.05, hot_key_min_rows=10), NO_BROADCAST):
        assert normalized(balance_drift_rows(star, block_ids=16, sizing=sizing).collect()) == whole
