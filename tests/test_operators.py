"""Properties of the shared operators."""

from hypothesis import HealthCheck, given, settings
from pyspark.sql import functions as F
from hypothesis import strategies as st

from shoplake import jobs
from shoplake.operators.capped_fold import capped_fold
from shoplake.operators.ids import assign_ids
from shoplake.operators.ranking import page, rank_by_text
from shoplake.plans.catalog import filtered_products, sort_order
from shoplake.sources.tables import Store

lines = st.lists(
    st.tuples(st.integers(0, 3), st.integers(-2, 15),
              st.lists(st.one_of(st.none(), st.integers(1, 6)), min_size=1, max_size=40)),
    min_size=1, max_size=6, unique_by=lambda x: x[0])


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines)
def test_capped_fold_equals_sequential(spark, data):
    rows, want = [], {}
    for line, cap, deltas in data:
        used = 0
        for i, d in enumerate(deltas):
            order = i * 3 + 1
            rows.append((line, order, d, cap))
            if d is not None and used + d <= cap:
                used += d
                want[(line, order)] = (True, used)
            else:
                want[(line, order)] = (False, used)
    df = spark.createDataFrame(rows, "line int, o bigint, d int, cap int")
    got = {(r.line, r.o): (r.accepted, r.used_after) for r in capped_fold(df, ["line"], "o", "d", "cap",
                                                                            chunk_size=4).collect()}
    assert got == want


def test_assign_ids_is_dense_and_ordered(spark):
    seqs = [5, 1, 900, 3_000_000, 17, 2_500_000, 42]
    df = spark.createDataFrame([(s,) for s in seqs], "seq bigint")
    got = {r.seq: r.id for r in assign_ids(df, "seq", 100, width=1000).collect()}
    assert got == {s: 100 + i + 1 for i, s in enumerate(sorted(seqs))}


def test_assign_ids_spreads_a_busy_log_over_tasks(spark):
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        numbered = assign_ids(spark.range(200_000).withColumnRenamed("id", "seq"), "seq", 0)
        tasks = [r["count"] for r in numbered.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set(coalesce, before)
    assert sum(tasks) == 200_000 and max(tasks) < 100_000


def test_pages_tile_the_whole_ordering(spark, sf):
    store = Store.open(spark, sf)
    p = filtered_products(store)
    order = sort_order("price", "desc")
    full = [r.id for r in p.orderBy(*order).collect()]
    tiled = []
    for n in range(1, len(full) // 12 + 2):
        tiled += [r.id for r in page(p, order, n, 12).orderBy("rank").collect()]
    assert tiled == full


def plan_text(spark, df):
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_no_cartesian_product_or_python_in_reports(spark, sf):
    for name in ("dashboard_totals", "category_activity", "top_products_by_revenue", "order_detail",
                 "customer_detail", "add_to_cart"):
        plan = plan_text(spark, getattr(jobs, name)(spark, sf))
        assert "CartesianProduct" not in plan, name
        assert "BatchEvalPython" not in plan, name


def test_search_filters_reach_the_scan(spark, sf):
    plan = plan_text(spark, jobs.search_products(spark, sf))
    for pushed in ("EqualTo(status,active)", "GreaterThanOrEqual(price,2.00)", "LessThanOrEqual(price,40.00)"):
        assert pushed in plan


def test_global_rank_matches_a_sort(spark):
    import datetime as dt

    from shoplake.operators.ranking import global_rank, newest_first_bucket

    base = dt.datetime(2024, 1, 1)
    rows = [(i, base + dt.timedelta(hours=(i * 37) % 500) if i % 11 else None) for i in range(300)]
    df = spark.createDataFrame(rows, "id bigint, ts timestamp_ntz")
    order = [F.col("ts").desc_nulls_last(), F.col("id")]
    got = [r.id for r in global_rank(df, newest_first_bucket(F.col("ts")), order).orderBy("rank").collect()]
    want = [r.id for r in df.orderBy(*order).collect()]
    assert got == want


def test_rank_by_text_matches_a_sort(spark):
    names = [None, "", "a", "ab", "abcd", "abcde", "abcdf", "abcd", "b", "é", "zz", None]
    rows = [(i % 2, i, name) for i, name in enumerate(names * 3)]
    ranked = rank_by_text(spark.createDataFrame(rows, "k int, id int, name string"), ["k"], F.col("name"), [F.col("id")])
    got = {r.id: r["rank"] for r in ranked.collect()}
    for k in (0, 1):
        order = sorted((r for r in rows if r[0] == k), key=lambda r: (r[2] is not None, r[2] or "", r[1]))
        assert [got[r[1]] for r in order] == list(range(1, len(order) + 1))
