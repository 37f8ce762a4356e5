"""Tables dealt out once by key."""

from __future__ import annotations

from ledgerlens.operators.dealing import deal


def test_dealt_rows_stay_while_others_come_to_them(spark):
    rows = spark.range(1000).selectExpr("IF(id < 600, 0, id % 7) AS k", "id AS item")
    dealt = deal(rows, "k", "item", together=100)
    assert {r.k: r._parts for r in dealt.large.collect()} == {0: 7}
    other = spark.range(5).selectExpr("id AS k", "id * 2 AS v")
    met = dealt.meet(other)
    assert sorted(map(tuple, met.select("k", "item", "v").collect())) == sorted(
        (k, i, 2 * k) for i in range(1000) if (k := 0 if i < 600 else i % 7) < 5)
    assert dealt.rows.rdd.getNumPartitions() == 4 and "REPARTITION" not in met._jdf.queryExecution().optimizedPlan().toString().split("InMemoryRelation")[0]
    dealt.rows.unpersist()
