"""Store writes: append, merge by key, load with quarantine, orphan repair."""

from __future__ import annotations

from pyspark.sql import functions as F

from prudentia.plans import reports, runs
from prudentia.schemas import CASHFLOWS
from prudentia.sources import store
from prudentia.sources.tables import distinct_rows, read_table


def _sorted(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_append_twice_adds_nothing(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    target = f"{scratch}/cashflows"
    batch = read_table(spark, root, "cashflows")
    store.append_new(spark, batch, target)
    first = _sorted(store.read_stored(spark, target, CASHFLOWS))
    store.append_new(spark, batch, target)
    assert _sorted(store.read_stored(spark, target, CASHFLOWS)) == first
    assert first == _sorted(runs.scan_cashflows(spark, root))


def test_merge_any_split_any_order_is_the_same(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    rows = read_table(spark, root, "cashflows")
    expected = _sorted(runs.scan_cashflows(spark, root))
    # late batch first: later dates, then earlier ones, then everything again
    store.merge_batches(
        spark,
        [rows.where(F.col("date") >= "2025-09-01"), rows.where(F.col("date") < "2025-09-01"), rows],
        f"{scratch}/a",
    )
    assert _sorted(store.read_stored(spark, f"{scratch}/a", CASHFLOWS)) == expected
    reports.merge_by_month(spark, rows, f"{scratch}/b")
    assert _sorted(store.read_stored(spark, f"{scratch}/b", CASHFLOWS)) == expected


def test_merge_replaces_a_known_id(spark, scratch):
    schema = "id bigint, date date, v int"
    first = spark.createDataFrame([(1, "2025-07-01", 10), (2, "2025-07-02", 20)], "id bigint, date string, v int").select(
        "id", F.to_date("date").alias("date"), "v")
    store.merge_by_key(spark, first, f"{scratch}/t")
    # id 1 moves to another date with a new value
    update = spark.createDataFrame([(1, "2025-07-03", 11)], "id bigint, date string, v int").select(
        "id", F.to_date("date").alias("date"), "v")
    store.merge_by_key(spark, update, f"{scratch}/t")
    got = sorted((r.id, str(r.date), r.v) for r in spark.read.schema(schema).parquet(f"{scratch}/t").collect())
    assert got == [(1, "2025-07-03", 11), (2, "2025-07-02", 20)]


def test_load_risk_store_counts_and_rerun(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    out = f"{scratch}/store"
    counts = {r.table_name: r for r in store.load_risk_store(spark, store.read_sources(spark, root), out).collect()}
    for t, r in counts.items():
        assert r.rows_read == read_table(spark, root, t).count()
        assert r.rows_loaded == r.rows_read - r.copies_dropped - r.rows_rejected
    loaded = spark.read.parquet(f"{out}/cashflows.parquet").count()
    assert loaded == counts["cashflows"].rows_loaded
    again = {r.table_name: tuple(r) for r in store.load_risk_store(spark, store.read_sources(spark, root), out).collect()}
    assert again == {t: tuple(r) for t, r in counts.items()}
    assert spark.read.parquet(f"{out}/cashflows.parquet").count() == loaded
    quarantined = spark.read.parquet(f"{out}/quarantine/cashflows.parquet")
    assert quarantined.where(F.size("broken_rules") == 0).count() == 0


def test_detach_leaves_only_known_scenarios(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    listing = reports.detach_scenarios_job(spark, store.read_sources(spark, root), scratch)
    known = {r.id for r in read_table(spark, root, "scenarios").collect()}
    for t in ("cashflows", "rwa", "irrbb", "balance_sheet"):
        ids = {r.scenario_id for r in spark.read.parquet(f"{scratch}/{t}").select("scenario_id").distinct().collect()}
        assert ids - {None} <= known
    changed = listing.where("changed").count()
    assert changed > 0 and listing.where("changed AND scenario_id IS NOT NULL").count() == 0


def test_rows_without_copies_are_not_shuffled(spark):
    rows = [(i, f"name {i}") for i in range(500)] + [(3, "name 3"), (4, "other"), (None, "a"), (None, "a"), (None, "b")]
    got = distinct_rows(spark.createDataFrame(rows, "id long, name string"))
    assert sorted(map(str, got.collect())) == sorted({str(r) for r in spark.createDataFrame(rows, "id long, name string").collect()})
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    once, again = plan.split("Union", 1)[1].split("Aggregate [id", 1)[0], plan
    assert "NOT coalesce" in once and "Union" in again


def test_copies_are_sought_after_dealing_rows_by_key(spark, scratch, monkeypatch):
    seen = []
    checkpoint = type(spark.range(1)).checkpoint
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", lambda df, *a: seen.append(df._jdf.queryExecution().optimizedPlan().toString()) or checkpoint(df, *a))
    day = spark.createDataFrame([(1, 5, "a"), (1, 5, "a"), (2, 6, "b")], "id long, date int, name string")
    store.merge_by_key(spark, day, f"{scratch}/merged")
    assert spark.read.parquet(f"{scratch}/merged").count() == 2
    assert "RepartitionByExpression [id" in seen[0]
