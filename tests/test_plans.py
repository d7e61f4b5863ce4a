"""Physical plans: no row-at-a-time Python, no cartesian products, pruned scans, few shuffles."""

from marketlens.plans import market, portfolio, reports, wallet


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_positions_stay_in_the_jvm_and_prune_columns(spark, sf001):
    p = plan(portfolio.run_positions_rebuild(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "CartesianProduct"):
        assert bad not in p
    scan = [line for line in p.splitlines() if "FileScan parquet" in line and "trades" in line][0]
    assert "notes" not in scan


def test_indicators_shuffle_by_symbol_once_after_cleaning(spark, sf001):
    p = plan(market.run_bar_indicators(spark, sf001))
    assert "FlatMapGroupsInPandas" not in p and "BatchEvalPython" not in p
    exchanges = [line for line in p.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 2


def test_no_single_partition_windows(spark, sf001):
    for df in (wallet.run_wallet_balances(spark, sf001), reports.run_trade_listing(spark, sf001)):
        p = plan(df)
        assert "SinglePartition" not in p
        assert "CartesianProduct" not in p


def test_top_k_is_limited_before_the_shuffle(spark, sf001):
    p = plan(reports.run_recent_activity(spark, sf001))
    assert "WindowGroupLimit" in p
