"""The dedup operators work on any feed described by a FeedSpec, here orders per customer."""

import compare
from feedcurator.operators import dedup
from feedcurator.spec import FeedSpec

ORDERS = FeedSpec(key="o_custkey", version=("o_orderdate",), tiebreak=("o_orderkey",))

NEWEST_ORDER_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY o_custkey ORDER BY o_orderdate DESC NULLS LAST,
                               o_orderkey DESC NULLS LAST) AS rn
  FROM read_parquet('{path}')
) WHERE rn = 1
"""


def test_newest_order_per_customer(spark, data_dir):
    path = f"{data_dir}/sf0.01/orders.parquet"
    orders = spark.read.parquet(path)
    got = dedup.latest_per_key(orders, ORDERS)
    con = compare.duck_connection(f"{data_dir}/sf0.01")
    spark_only, duck_only = compare.diff(got, con, NEWEST_ORDER_SQL.format(path=path))
    assert not spark_only and not duck_only
    assert got.count() == orders.select("o_custkey").distinct().count()
