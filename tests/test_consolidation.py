"""Consolidation runs over small raw folders: snapshots, history, failures and the run log."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lakeline.plans import catalog, consolidation
from lakeline.schemas import LOOKUPS, PURCHASES, RUN_LOG, SHOPPERS, Source, default_sources, with_lineage
from lakeline.sinks.writers import tag_lineage, write_snapshot
from lakeline.sources.files import read_table
from tests.test_readers_writers import HEADER, SHOPPER_OBJS, write

T1, T2 = datetime(2025, 1, 1, 6), datetime(2025, 1, 1, 8, 0, 0, 5)


def raw(tmp):
    # Made-up raw files for the test; p3 is deliberately truncated and p4 is an array.
    write(f"{tmp}/raw/purchases/d1", "a.csv", HEADER
          + "1,1,p,0.10,2024-01-31,00420001,f1,2024-02-01T00:00:00\n"
          + "1,1,p,0.10,2024-01-31,00420001,f1,2024-02-01T00:00:00\n"
          + "2,9,q,,2024-02-29,00420001,f1,2024-03-01T00:00:00\n")
    write(f"{tmp}/raw/shoppers", "e1.json", "[\n  " + ",\n  ".join(SHOPPER_OBJS) + "\n]\n")
    write(f"{tmp}/raw/postal/a", "p1.json", '{"cep": "00420001", "city": "X", "fetched_at": "2024-01-01T00:00:00"}')
    write(f"{tmp}/raw/postal/b", "p2.json", '{\n "cep": "00420001"\n}\n')
    write(f"{tmp}/raw/postal/c", "p3.json", '{"cep": "00420001"')
    write(f"{tmp}/raw/postal/d", "p4.json", '[1]')
    return f"{tmp}/raw"


def run(spark, tmp, ts, keep_history=False, sources=None):
    return consolidation.consolidate(spark, "consolidate", sources or default_sources(raw(tmp)),
                                f"{tmp}/out", f"{tmp}/out/run_log", ts, keep_history).collect()


def test_full_run_counts_and_lineage(spark, tmp):
    (row,) = run(spark, tmp, T1)
    assert (row.sales_count, row.customers_count, row.postal_count, row.status) == (3, 2, 2, "SUCCESS")
    p = read_table(spark, f"{tmp}/out/purchases")
    assert {r.processed_at for r in p.select("processed_at").distinct().collect()} == {"2025-01-01T06:00:00.000000"}
    assert {r.source for r in p.select("source").distinct().collect()} == {"purchases"}
    assert p.where("postal_code = '00420001'").count() == 3
    q = spark.read.parquet(f"{tmp}/out/quarantine/lookups").collect()
    assert sorted(r.reason for r in q) == ["not_json", "not_object"]


def test_second_run_replaces_or_keeps_history(spark, tmp):
    run(spark, tmp, T1)
    run(spark, tmp, T2)
    parts = read_table(spark, f"{tmp}/out/shoppers").select("processed_at").distinct().count()
    assert parts == 1
    assert spark.read.parquet(f"{tmp}/out/run_log").count() == 2


def test_keep_history_leaves_both_snapshots(spark, tmp):
    run(spark, tmp, T1, keep_history=True)
    run(spark, tmp, T2, keep_history=True)
    counts = consolidation.snapshot_counts(spark, f"{tmp}/out", ["purchases", "shoppers", "lookups"]).collect()
    assert len(counts) == 6
    assert {r.n_rows for r in counts if r.table_name == "purchases"} == {3}


def test_failed_source_keeps_old_snapshot(spark, tmp):
    run(spark, tmp, T1)
    cols = HEADER.strip().split(",")
    # A made-up file whose header lists the columns in another order.
    write(f"{tmp}/raw/purchases/d2", "b.csv", ",".join(reversed(cols)) + "\n" + "x" * 3 + "\n")
    srcs = default_sources(f"{tmp}/raw")
    (row,) = consolidation.consolidate(spark, "consolidate", srcs, f"{tmp}/out", f"{tmp}/out/run_log", T2).collect()
    assert (row.status, row.sales_count, row.customers_count) == ("PARTIAL", 0, 2)
    p = read_table(spark, f"{tmp}/out/purchases")
    assert [r.processed_at for r in p.select("processed_at").distinct().collect()] == ["2025-01-01T06:00:00.000000"]
    assert p.count() == 3
    s = read_table(spark, f"{tmp}/out/shoppers").select("processed_at").distinct().collect()
    assert [r.processed_at for r in s] == ["2025-01-01T08:00:00.000005"]


def test_missing_and_empty_sources(spark, tmp):
    raw(tmp)
    srcs = default_sources(f"{tmp}/raw")
    srcs[1] = srcs[1].__class__("shoppers", "json", f"{tmp}/nowhere", SHOPPERS, layout="array")
    (row,) = consolidation.consolidate(spark, "c", srcs, f"{tmp}/out", f"{tmp}/out/log", T1).collect()
    assert (row.customers_count, row.status) == (0, "SUCCESS")
    empty = [s.__class__(s.name, s.fmt, f"{tmp}/none-{s.name}", s.schema, s.layout) for s in srcs]
    assert consolidation.consolidate(spark, "c", empty, f"{tmp}/out2", f"{tmp}/out2/log", T1).count() == 0
    assert not os.path.exists(f"{tmp}/out2/log")


def test_register_is_idempotent_and_sync_adds_partitions(spark, tmp):
    run(spark, tmp, T1, keep_history=True)
    tables = {"consolidated_purchases": (f"{tmp}/out/purchases", with_lineage(PURCHASES), ["processed_at"]),
              "consolidated_lookups": (f"{tmp}/out/lookups", with_lineage(LOOKUPS), ["processed_at"]),
              "run_log": (f"{tmp}/out/run_log", RUN_LOG, [])}
    db = "t_" + os.path.basename(tmp).replace("-", "_")
    first = sorted(catalog.register(spark, db, tables).collect())
    assert sorted(catalog.register(spark, db, tables).collect()) == first
    assert dict(first) == {"consolidated_purchases": 3, "consolidated_lookups": 2, "run_log": 1}
    run(spark, tmp, T2, keep_history=True)
    synced = catalog.sync_partitions(spark, f"{db}.consolidated_purchases").collect()
    assert sorted((r.processed_at, r.n_rows) for r in synced) == [
        ("2025-01-01T06:00:00.000000", 3), ("2025-01-01T08:00:00.000005", 3)]
    assert catalog.run_sql(spark, "SELECT count(*) AS n FROM consolidated_purchases", db).first().n == 6


def test_evolve_adds_widens_and_reports_vanished(spark, tmp):
    path = f"{tmp}/t"
    spark.createDataFrame([(1, "a", "v1")], "n int, gone string, processed_at string") \
        .write.partitionBy("processed_at").parquet(path)
    db = "e_" + os.path.basename(tmp).replace("-", "_")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    catalog.register_table(spark, f"{db}.t", path, spark.read.parquet(path).schema, ["processed_at"])
    spark.createDataFrame([(2**40, "x", "v2")], "n bigint, added string, processed_at string") \
        .write.mode("append").partitionBy("processed_at").parquet(path)
    got = {r.column: r.change for r in catalog.evolve(spark, f"{db}.t", path, ["processed_at"]).collect()}
    assert got == {"n": "widened", "gone": "vanished", "added": "added"}
    rows = sorted(spark.table(f"{db}.t").select("n").collect())
    assert [r.n for r in rows] == [1, 2**40]


def test_discover_reports_each_dataset(spark, tmp):
    run(spark, tmp, T1)
    got = catalog.discover(spark, f"{tmp}/raw").collect()
    datasets = {(r.dataset, r.format) for r in got}
    assert ("purchases", "csv") in datasets and ("shoppers", "json:array") in datasets
    cols = {(r.dataset, r.column) for r in got}
    assert ("postal", "cep") in cols


def test_register_at_new_location_repoints_table(spark, tmp):
    db = "r_" + os.path.basename(tmp).replace("-", "_")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    for name, n in (("a", 1), ("b", 3)):
        spark.range(n).write.parquet(f"{tmp}/{name}")
        catalog.register_table(spark, f"{db}.t", f"{tmp}/{name}", spark.read.parquet(f"{tmp}/{name}").schema)
        assert spark.table(f"{db}.t").count() == n


def test_failed_source_in_history_mode_adds_no_partition(spark, tmp):
    run(spark, tmp, T1, keep_history=True)
    cols = HEADER.strip().split(",")
    # A made-up file whose header lists the columns in another order.
    write(f"{tmp}/raw/purchases/d2", "b.csv", ",".join(reversed(cols)) + "\n" + "x" * 3 + "\n")
    (row,) = consolidation.consolidate(spark, "c", default_sources(f"{tmp}/raw"), f"{tmp}/out",
                                       f"{tmp}/out/run_log", T2, keep_history=True).collect()
    assert (row.status, row.sales_count) == ("PARTIAL", 0)
    p = read_table(spark, f"{tmp}/out/purchases")
    assert [r.processed_at for r in p.select("processed_at").distinct().collect()] == ["2025-01-01T06:00:00.000000"]
    assert p.count() == 3
    assert read_table(spark, f"{tmp}/out/shoppers").select("processed_at").distinct().count() == 2


def test_columns_of_any_partition_or_file_count(spark, tmp):
    path, db = f"{tmp}/t", "m_" + os.path.basename(tmp).replace("-", "_")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    before = spark.catalog.currentDatabase()

    def add(columns, day, *values):
        spark.createDataFrame([values], columns).write.mode("append").parquet(f"{path}/processed_at={day}")

    add("n int", "v1", 1)
    catalog.register_table(spark, f"{db}.t", path, spark.read.parquet(path).schema, ["processed_at"])
    add("n int, older string", "v1", 1, "x")
    add("n int", "v2", 1)
    add("n int, one_file double", "v2", 1, 2.0)
    got = {r.column: r.change for r in catalog.evolve(spark, f"{db}.t", path, ["processed_at"]).collect()}
    assert got == {"n": "unchanged", "older": "added", "one_file": "added"}
    assert catalog.run_sql(spark, "SELECT older, one_file FROM t", db).count() == 2
    assert spark.catalog.currentDatabase() == before


def test_discovery_reads_every_file(spark, tmp):
    for i in range(45):
        write(f"{tmp}/raw/things/{i}", f"{i:02d}.json", '{"a": 1, "late": 2}' if i == 40 else '{"a": 1}')
    got = {(r.format, r.column) for r in catalog.discover(spark, f"{tmp}/raw").collect()}
    assert got == {("json:lines", "a"), ("json:lines", "late")}


def test_interrupted_write_leaves_the_table_as_it_was(spark, tmp):
    rows = tag_lineage(spark.range(5), "s", T1)
    assert write_snapshot(spark, rows, f"{tmp}/table") == 5

    def stop(_rows):
        raise RuntimeError("stopped before the switch")

    with pytest.raises(RuntimeError):
        write_snapshot(spark, tag_lineage(spark.range(9), "s", T2), f"{tmp}/table", keep=F.col("id") > 1, set_aside=stop)
    broken = tag_lineage(spark.range(9).withColumn("id", F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("bad row")))), "s", T2)
    with pytest.raises(Exception, match="bad row"):
        write_snapshot(spark, broken, f"{tmp}/table")
    assert sorted(r.id for r in read_table(spark, f"{tmp}/table").collect()) == [0, 1, 2, 3, 4]
    assert write_snapshot(spark, tag_lineage(spark.range(2), "s", T2), f"{tmp}/table") == 2
    assert {(r.id, r.processed_at) for r in read_table(spark, f"{tmp}/table").collect()} == {(0, "2025-01-01T08:00:00.000005"), (1, "2025-01-01T08:00:00.000005")}


def test_unreadable_rows_are_set_aside(spark, tmp):
    # Made-up rows: unreadable values in several columns, a quoted comma, a field too few and one too many.
    bad = ['2,x,"a, ""b""",n/a,2024-01-31,1,f1,2024-02-01T00:00:00', "3,1,p,1.00,00/00/0000,1,f1,soon", "4,1,p,1.00,2024-01-31,1,f1",
           "5,1,p,1.00,2024-01-31,1,f1,2024-02-01T00:00:00,extra", "x,1,p,1.00,2024-01-31,1,f1,2024-02-01T00:00:00"]
    good = ["1,1, p ,0.10,2024-01-31,00420001,f1,2024-02-01T00:00:00", "1,1, p ,0.10,2024-01-31,00420001,f1,2024-02-01T00:00:00", "6,,,,,,f1,"]
    write(f"{tmp}/in/a", "a.csv", HEADER + "\n".join(bad[:2] + good) + "\n")
    write(f"{tmp}/in/b", "b.csv", HEADER + "\n".join(bad[2:] + bad[4:]) + "\n")
    source = Source("purchases", "csv", f"{tmp}/in", PURCHASES, set_aside=True)
    (row,) = run(spark, tmp, T1, sources=[source])
    assert (row.sales_count, row.status) == (3, "SUCCESS")
    table = read_table(spark, f"{tmp}/out/purchases")
    assert table.columns == [f.name for f in with_lineage(PURCHASES).fields]
    assert sorted((r.sale_id, r.product) for r in table.collect()) == [(1, " p "), (1, " p "), (6, None)]
    aside = spark.read.parquet(f"{tmp}/out/quarantine/purchases").collect()
    assert sorted(r.bad_text for r in aside) == sorted(bad + bad[4:])
    assert {r.bad_text: r.bad_columns for r in aside} == dict(zip(bad, [["amount", "customer_id"], ["received_at", "sale_date"], ["received_at"], [], ["sale_id"]], strict=True))
    assert {r.sale_id: (r.product, r.amount is None) for r in aside if r.sale_id} == {2: ('a, "b"', True), 3: ("p", False), 4: ("p", False), 5: ("p", False)}


def test_source_of_unreadable_rows_only_keeps_the_old_table(spark, tmp):
    write(f"{tmp}/in", "a.csv", HEADER + "1,1,p,0.10,2024-01-31,1,f1,2024-02-01T00:00:00\n")
    source = Source("purchases", "csv", f"{tmp}/in", PURCHASES, set_aside=True)
    run(spark, tmp, T1, sources=[source])
    write(f"{tmp}/in", "a.csv", HEADER + "1,1,p,unreadable,2024-01-31,1,f1,2024-02-01T00:00:00\n")
    run(spark, tmp, T2, sources=[source])
    assert read_table(spark, f"{tmp}/out/purchases").count() == 1
    assert spark.read.parquet(f"{tmp}/out/quarantine/purchases").count() == 1


def test_small_files_share_tasks(spark, tmp):
    for i in range(150):
        write(f"{tmp}/raw/purchases", f"{i:03}.csv", HEADER + f"{i},1,p,0.10,2024-01-31,00420001,f{i},2024-02-01T00:00:00\n")
    run(spark, tmp, T1, sources=default_sources(f"{tmp}/raw")[:1])
    table = read_table(spark, f"{tmp}/out/purchases")
    assert table.count() == 150
    assert len(table.inputFiles()) <= spark.sparkContext.defaultParallelism + 1
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None


def test_array_files_are_inferred_in_several_tasks(spark, tmp):
    # Made-up records; the first file starts with a byte-order mark.
    for i in range(40):
        write(f"{tmp}/raw/shoppers", f"{i:02}.json", ("" if i else "\ufeff") + f'[\n {{"id": {i}, "day": "2024-01-31"}},\n {{"c{i % 3}": 1.5}}\n]\n')
    tasks = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("infer-arrays", "schema of array files")
    try:
        schema = catalog.infer_schema(spark, f"{tmp}/raw/shoppers", "json", "array")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert {f.name: f.dataType.simpleString() for f in schema} == {"c0": "double", "c1": "double", "c2": "double", "day": "timestamp", "id": "bigint"}
    stages = [tasks.getStageInfo(s) for j in tasks.getJobIdsForGroup("infer-arrays") for s in tasks.getJobInfo(j).stageIds]
    assert max(s.numTasks for s in stages if s) > 1
