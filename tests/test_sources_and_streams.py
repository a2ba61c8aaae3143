"""Landing, header contracts, report sink and the streaming jobs."""

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from freightlens.operators import cleaning
from freightlens.operators.departure_table import DepartureTable
from freightlens.plans import queries
from freightlens.sources.headers import (
    LOAD_ORDER_HEADERS,
    MANIFEST_HEADERS,
    PENDING_HEADERS,
    MissingColumns,
    conform,
    resolve_headers,
)
from freightlens.sources.landing import land_export, read_landed
from freightlens.sources.report import write_report
from freightlens.sources.tables import read_table
from freightlens.streaming.landing import land_invoices_stream
from freightlens.streaming.redeliveries import (
    attribute_redeliveries_stream,
    daily_redeliveries_stream,
    correct_redeliveries_stream,
    read_attributed,
    served_months,
    read_counts,
)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_landing_fails_naming_every_missing_column(spark, data_root):
    inv = read_table(spark, f"{data_root}/sf0.001", "invoices").drop("plate", "city")
    with pytest.raises(MissingColumns) as err:
        land_export(inv, "invoices", "/nonexistent")
    assert "plate" in str(err.value) and "city" in str(err.value)


def test_landing_overwrites_only_the_months_it_carries(spark, data_root, scratch):
    inv = read_table(spark, f"{data_root}/sf0.001", "invoices")
    path = f"{scratch}/invoices"
    land_export(inv, "invoices", path)
    first = read_landed(spark, "invoices", path)
    total = first.count()
    july = inv.filter(F.date_format("ship_date", "yyyy-MM") == "2025-07")
    land_export(july.limit(3), "invoices", path)
    again = read_landed(spark, "invoices", path)
    n_july = july.count()
    assert again.count() == total - n_july + 3
    assert again.filter(F.col("month") == "2025-08").count() == first.filter(F.col("month") == "2025-08").count()


def test_headers_resolve_by_alias_accent_and_prefix(spark):
    cols = ["DATA SAIDA", "num romaneio", "Tipo Veicular", "CIDADE", "QTD NF", "Soma de PESO BRUTO (kg)",
            "VALOR", "FRETE DEDICADO", "FRETE_FRACIONADO"]
    found = resolve_headers(cols, MANIFEST_HEADERS)
    assert found["ship_date"] == "DATA SAIDA" and found["manifest_no"] == "num romaneio"
    assert found["gross_weight"] == "Soma de PESO BRUTO (kg)"
    assert found["vehicles"] is None
    df = spark.createDataFrame([tuple(range(len(cols)))], cols)
    out = conform(df, MANIFEST_HEADERS)
    assert out.collect()[0].vehicles == 1.0


def test_mixed_cells_reach_the_cleaning_jobs(spark):
    """Numbers, pt-BR text, dates and serial days in one column each; all values are made up."""
    pending = spark.createDataFrame([("A", "SP", "35.5", 1), ("B", "SP", '"35.5"', 2), ("C", "SP", '"3.591,42"', 3), ("D", "SP", None, 4)],
                                    "Cliente string, Estado string, cell string, row_seq long")
    pending = pending.select("Cliente", "Estado", F.lit("X").alias("Município"), F.parse_json("cell").alias("Entrega-Peso"), "row_seq")
    cleaned = cleaning.clean_pending(conform(pending, PENDING_HEADERS))
    assert [r.weight for r in cleaned.orderBy("row_seq").collect()] == [35.5, 355.0, 3591.42, 0.0]
    cells = ["45292", "45292.75", '"2024-01-01"', '"45292"', '"3D"', None]
    orders = spark.createDataFrame([(c, i) for i, c in enumerate(cells)], "cell string, row_seq long").select(
        F.parse_json("cell").alias("Data Saída"), F.lit("1").alias("Carro Nº"), F.lit("A").alias("Razao social"),
        F.lit(1.0).alias("PESO"), "row_seq")
    days = cleaning.clean_load_orders(conform(orders, LOAD_ORDER_HEADERS)).select("row_seq", "day").collect()
    assert {r.row_seq: r.day for r in days} == dict.fromkeys(range(4), dt.date(2024, 1, 1))


def test_headers_report_all_missing_required_columns(spark):
    df = spark.createDataFrame([(1, 2)], ["CIDADE", "VALOR"])
    with pytest.raises(MissingColumns) as err:
        conform(df, MANIFEST_HEADERS)
    for name in ("ship_date", "manifest_no", "shared_freight"):
        assert name in str(err.value)


def test_report_sink_writes_each_dataset_and_a_manifest(spark, scratch):
    a = spark.range(3).withColumnRenamed("id", "x")
    empty = spark.range(0).withColumnRenamed("id", "y")
    manifest = write_report(spark, {"a": a, "empty": empty}, f"{scratch}/report",
                            dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc))
    got = {r.dataset: (r.records, r.generated_at) for r in manifest.collect()}
    assert got == {"a": (3, "2026-01-01T00:00:00Z"), "empty": (0, "2026-01-01T00:00:00Z")}


def _split_files(spark, data_dir, table, folder, parts=3):
    """Copy an export into ``parts`` files, one per range of rows, to feed a file stream."""
    os.makedirs(folder, exist_ok=True)
    df = read_table(spark, data_dir, table)
    bounds = df.agg(F.min("row_seq"), F.max("row_seq")).collect()[0]
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    for i in range(parts):
        chunk = df.filter((F.col("row_seq") >= lo + i * step) & (F.col("row_seq") < lo + (i + 1) * step))
        tmp = f"{folder}/_tmp{i}"
        chunk.coalesce(1).write.parquet(tmp)
        name = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        shutil.move(f"{tmp}/{name}", f"{folder}/{table}-{i}.parquet")


def test_invoice_stream_resumes_without_duplicates(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    incoming = f"{scratch}/incoming"
    _split_files(spark, d, "invoices", incoming, parts=3)
    table, ckpt = f"{scratch}/table", f"{scratch}/ckpt"
    os.rename(f"{incoming}/invoices-2.parquet", f"{scratch}/later.parquet")
    land_invoices_stream(spark, incoming, table, ckpt, pattern="invoices-*.parquet")
    partial = read_landed(spark, "invoices", table).count()
    # A restart after a new file arrives lands only the new rows.
    os.rename(f"{scratch}/later.parquet", f"{incoming}/invoices-2.parquet")
    land_invoices_stream(spark, incoming, table, ckpt, pattern="invoices-*.parquet")
    # The same rows delivered again under another file name are not landed twice.
    shutil.copy(f"{incoming}/invoices-0.parquet", f"{incoming}/invoices-9.parquet")
    land_invoices_stream(spark, incoming, table, ckpt, pattern="invoices-*.parquet")
    landed = read_landed(spark, "invoices", table)
    source = read_table(spark, d, "invoices")
    assert partial < source.count()
    assert landed.count() == source.count() == landed.select("row_seq").distinct().count()


def test_invoice_stream_keeps_extra_columns_and_names_missing_ones(spark, data_root, scratch):
    rows = read_table(spark, f"{data_root}/sf0.001", "invoices").limit(20)
    rows.withColumn("note", F.lit("kept")).write.parquet(f"{scratch}/in/a.parquet")
    land_invoices_stream(spark, f"{scratch}/in/a.parquet", f"{scratch}/table", f"{scratch}/ckpt", pattern="*.parquet")
    assert {r.note for r in spark.read.parquet(f"{scratch}/table").collect()} == {"kept"}
    rows.drop("plate", "city").write.parquet(f"{scratch}/in/b.parquet")
    with pytest.raises(StreamingQueryException, match="plate.*city|city.*plate"):
        land_invoices_stream(spark, f"{scratch}/in/b.parquet", f"{scratch}/other", f"{scratch}/c2", pattern="*.parquet")


def test_streams_read_exports_that_are_folders_of_part_files(spark, data_root, scratch):
    for name in ("invoices", "occurrences"):
        rows = read_table(spark, f"{data_root}/sf0.001", name)
        rows.repartition(3).write.parquet(f"{scratch}/exports/{name}.parquet")
    landed = queries.land_invoices_stream(spark, f"{scratch}/exports")
    assert sorted(r.row_seq for r in landed.collect()) == sorted(
        r.row_seq for r in read_table(spark, f"{data_root}/sf0.001", "invoices").collect())
    whole = queries.attribute_redeliveries_stream(spark, f"{data_root}/sf0.001")
    parts = queries.attribute_redeliveries_stream(spark, f"{scratch}/exports")
    assert whole.count() > 0 and sorted(map(repr, parts.collect())) == sorted(map(repr, whole.collect()))


def test_streamed_attribution_and_counts_equal_the_batch_reports(spark, data_root, scratch):
    d = f"{data_root}/sf0.01"
    incoming = f"{scratch}/occ"
    _split_files(spark, d, "occurrences", incoming, parts=3)
    att, cnt = f"{scratch}/attributed", f"{scratch}/counts"
    departures = f"{scratch}/departures"
    DepartureTable(spark, departures).add(read_table(spark, d, "invoices"))
    attribute_redeliveries_stream(spark, incoming, departures, att, f"{scratch}/c1", pattern="occurrences-*.parquet")
    daily_redeliveries_stream(spark, att, cnt, f"{scratch}/c2")
    batch = queries.redelivery_attribution(spark, d)
    streamed = read_attributed(spark, att).select(*batch.columns)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))
    counts = sorted(map(tuple, read_counts(spark, cnt).collect()))
    expected = queries.redelivery_counts(spark, d).filter("grain = 'day_carrier'").select(
        "day", "carrier_name", "redeliveries")
    assert counts == sorted(map(tuple, expected.collect()))


def test_daily_counts_resume_after_a_stop_without_double_counting(spark, data_root, scratch):
    d = f"{data_root}/sf0.01"
    incoming = f"{scratch}/occ"
    _split_files(spark, d, "occurrences", incoming, parts=3)
    os.rename(f"{incoming}/occurrences-2.parquet", f"{scratch}/later.parquet")
    att, cnt = f"{scratch}/attributed", f"{scratch}/counts"
    departures = f"{scratch}/departures"
    DepartureTable(spark, departures).add(read_table(spark, d, "invoices"))
    for _ in range(2):
        attribute_redeliveries_stream(spark, incoming, departures, att, f"{scratch}/c1", pattern="occurrences-*.parquet")
        daily_redeliveries_stream(spark, att, cnt, f"{scratch}/c2")
        if os.path.exists(f"{scratch}/later.parquet"):
            os.rename(f"{scratch}/later.parquet", f"{incoming}/occurrences-2.parquet")
    counts = sorted(map(tuple, read_counts(spark, cnt).collect()))
    expected = queries.redelivery_counts(spark, d).filter("grain = 'day_carrier'").select(
        "day", "carrier_name", "redeliveries")
    assert counts == sorted(map(tuple, expected.collect()))


def test_late_departures_correct_attribution_and_counts(spark, data_root, scratch):
    """Incidents come before most of their departures."""
    d = f"{data_root}/sf0.01"
    incoming, att, cnt = f"{scratch}/occ", f"{scratch}/attributed", f"{scratch}/counts"
    _split_files(spark, d, "occurrences", incoming, parts=2)
    invoices = read_table(spark, d, "invoices")
    table = DepartureTable(spark, f"{scratch}/departures")
    batch = queries.redelivery_attribution(spark, d)
    expected = sorted(map(tuple, batch.collect()))
    late = F.pmod(F.xxhash64("row_seq"), F.lit(3)) > 0
    stored = []
    for loaded in (invoices.filter(~late), invoices.filter(late)):
        table.add(loaded)
        attribute_redeliveries_stream(spark, incoming, table.path, att, f"{scratch}/c1", pattern="occurrences-*.parquet")
        stored.append(sorted(map(tuple, read_attributed(spark, att).select(*batch.columns).collect())))
        correct_redeliveries_stream(spark, incoming, table.path, att, f"{scratch}/c2", pattern="occurrences-*.parquet")
        daily_redeliveries_stream(spark, att, cnt, f"{scratch}/c3")
    assert stored[0] != expected != stored[1]
    assert expected == sorted(map(tuple, read_attributed(spark, att).select(*batch.columns).collect()))
    daily = queries.redelivery_counts(spark, d).filter("grain = 'day_carrier'").select("day", "carrier_name", "redeliveries")
    assert sorted(map(tuple, read_counts(spark, cnt).collect())) == sorted(map(tuple, daily.collect()))


def test_incidents_refer_to_departures_of_the_month_before():
    assert served_months(["2025-11", "2025-12"]) == ["2025-11", "2025-12", "2026-01"]
    assert served_months([]) == []
