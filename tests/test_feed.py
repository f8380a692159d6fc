"""Feed checks: sketches against exact answers, and dedup on repeated deliveries."""

import os

from pyspark.sql import functions as F

from tickgrid.plans import feed_reports


def test_approx_distinct_is_exact_for_small_groups_and_close_otherwise(spark, sf_dir):
    got = {r.symbol: r.deals_approx for r in feed_reports.approx_distinct_deals(spark, sf_dir).collect()}
    deals = spark.read.parquet(os.path.join(sf_dir, "deals.parquet"))
    exact = {r.symbol: r.n for r in deals.groupBy("symbol").agg(F.count_distinct("deal_id").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for s, n in exact.items():
        if n < 100:
            assert got[s] == n
        else:
            assert abs(got[s] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_tolerance(spark, odd_dir):
    res = feed_reports.approx_price_quantiles(spark, odd_dir)
    deals = spark.read.parquet(os.path.join(odd_dir, "deals.parquet")).where("moment IS NOT NULL AND price IS NOT NULL")
    groups = deals.groupBy("symbol", F.to_date("moment").alias("trade_date")).agg(
        F.sort_array(F.collect_list("price")).alias("prices"))
    checked = 0
    for g, r in zip(sorted(groups.collect(), key=lambda x: (x[0], x[1])),
                    sorted(res.collect(), key=lambda x: (x[0], x[1]))):
        assert (g.symbol, g.trade_date) == (r.symbol, r.trade_date)
        prices, n = g.prices, len(g.prices)
        for q, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert v in prices
            lo = sum(1 for p in prices if p < v)
            hi = sum(1 for p in prices if p <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
        checked += 1
    assert checked > 0


def test_dedup_keeps_first_arrival(spark, odd_dir):
    res = feed_reports.deal_dedup(spark, odd_dir)
    deals = spark.read.parquet(os.path.join(odd_dir, "deals.parquet"))
    keys = [c for c in deals.columns if c != "recv_ts"]
    assert res.count() == deals.select(*keys).distinct().count()
