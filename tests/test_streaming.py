"""Streams end with the batch result, whatever the arrival order, batching and failures."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgersieve import Thresholds
from ledgersieve.plans import layers
from ledgersieve.schemas import SchemaMismatchError
from ledgersieve.streaming import awards, ledger, purchasing, runner
from ledgersieve.streaming.runner import Pace
from tests.support import (
    build_arrow_table,
    assert_matches_crosscheck,
    award,
    query_tables,
    get_crosscheck_rows,
    values,
)

pytestmark = pytest.mark.usefixtures("as_if_history_were_long")

PURCHASING_TABLES = ["fact_purchase_order", "fact_goods_receipt", "fact_invoice"]
NUM_BATCHES = 3

# Each stream with its inputs, and the last table that it writes in a batch.
STREAMS = [
    (awards.stream_award_ingest, ["award_pages"], layers.SILVER_AWARDS),
    (awards.stream_award_upsert, ["award_actions"], awards.AWARD_STATES),
    (awards.stream_vendor_concentration, ["award_actions"], awards.RECIPIENT_TOTALS),
    (awards.stream_duplicate_awards, ["bronze_awards"], layers.GOLD_DUPLICATES),
    (ledger.stream_journal_alerts, ["fact_journal_entry"], ledger.JOURNAL_ALERTS),
    (ledger.stream_benford_monitor, ["fact_journal_entry"], ledger.BENFORD_MONITOR),
    (purchasing.stream_three_way_match, PURCHASING_TABLES, purchasing.INVOICE_STATUS),
]


@pytest.fixture
def deliver(awkward_source, tmp_path):
    """Land one of three random shares of some tables, and return the landing folder."""

    def land(tables, delivery):
        for table in tables:
            rows = pq.read_table(f"{awkward_source}/{table}.parquet")
            order = random.Random(table).sample(range(len(rows)), len(rows))
            folder = tmp_path / "landing" / f"{table}.parquet"
            folder.mkdir(parents=True, exist_ok=True)
            pq.write_table(rows.take(order[delivery::NUM_BATCHES]), folder / "_partial")
            (folder / "_partial").rename(folder / f"{delivery}.parquet")
        return str(tmp_path / "landing")

    return land


@pytest.mark.parametrize(
    "job, tables, last_table", STREAMS, ids=[s[0].__name__ for s in STREAMS]
)
def test_a_stream_survives_a_stop_within_a_batch(
    spark, warehouse, deliver, stop_before_commit, job, tables, last_table
):
    landing = deliver(tables, 0)
    assert_matches_crosscheck(
        job(spark, landing, warehouse.root), landing, job.__name__
    )

    deliver(tables, 1)
    stop_before_commit(last_table)
    with pytest.raises(StreamingQueryException, match="power cut"):
        job(spark, landing, warehouse.root)

    deliver(tables, 2)
    result = job(spark, landing, warehouse.root, pace=Pace(max_files_per_batch=1))
    assert_matches_crosscheck(result, landing, job.__name__)


@pytest.mark.parametrize(
    "job, tables", [each[:2] for each in (*STREAMS[:3], STREAMS[-1])]
)
def test_a_batch_that_was_stored_but_not_acknowledged_is_not_applied_twice(
    spark, warehouse, deliver, monkeypatch, job, tables
):
    def then_fail(store):
        def stored(*arguments):
            store(*arguments)
            raise OSError("power cut")

        return stored

    landing = deliver(tables, 0)
    job(spark, landing, warehouse)
    deliver(tables, 1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(runner, "_store", then_fail(runner._store))
        job(spark, landing, warehouse)
    deliver(tables, 2)
    assert_matches_crosscheck(job(spark, landing, warehouse), landing, job.__name__)


def test_what_cannot_be_used_is_quarantined_once(spark, awkward_source, warehouse):
    for _ in range(2):
        awards.stream_award_ingest(spark, awkward_source, warehouse)
        awards.stream_award_upsert(spark, awkward_source, warehouse)
    responses = query_tables(awkward_source, "FROM award_pages")
    unusable = len(responses) - len(
        get_crosscheck_rows(awkward_source, "usable_responses")
    )
    assert warehouse.read(awards.QUARANTINED_RESPONSES).count() == unusable
    nameless = query_tables(awkward_source, "FROM award_actions WHERE award_id IS NULL")
    assert warehouse.read(awards.QUARANTINED_ACTIONS).count() == len(nameless)


def test_a_stream_with_an_interval_runs_until_it_is_stopped(spark, warehouse, deliver):
    def wait_for_batch(batch):
        deadline = time.monotonic() + 60
        while not Path(
            warehouse.root, ledger.JOURNAL_ALERTS, f"batch={batch}/_SUCCESS"
        ).exists():
            assert time.monotonic() < deadline
            time.sleep(0.2)

    landing = deliver(["fact_journal_entry"], 0)
    pace = Pace(interval="200 milliseconds")
    with ThreadPoolExecutor() as pool:
        running = pool.submit(
            ledger.stream_journal_alerts, spark, landing, warehouse, pace=pace
        )
        try:
            wait_for_batch(0)
            deliver(["fact_journal_entry"], 1)
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert running.done()
    alerts = warehouse.read(ledger.JOURNAL_ALERTS).drop("batch")
    assert_matches_crosscheck(alerts, landing, "stream_journal_alerts")


def test_a_stream_refuses_a_table_that_another_job_filled(
    spark, awkward_source, warehouse
):
    warehouse.replace(layers.SILVER_AWARDS, layers.Silver(spark, awkward_source).awards)
    with pytest.raises(ValueError, match="never seen"):
        awards.stream_award_ingest(spark, awkward_source, warehouse)


def test_a_stream_may_start_before_anything_has_landed(
    spark, tmp_path, warehouse, deliver
):
    (tmp_path / "landing" / "award_actions.parquet").mkdir(parents=True)
    job = awards.stream_vendor_concentration
    assert job(spark, str(tmp_path / "landing"), warehouse).isEmpty()
    landing = deliver(["award_actions"], 0)
    assert_matches_crosscheck(job(spark, landing, warehouse), landing, job.__name__)


@pytest.fixture
def land(tmp_path):
    """Land one more file for each of some tables, and return the landing folder."""

    def write(**tables):
        for table, rows in tables.items():
            folder = tmp_path / "landing" / f"{table}.parquet"
            folder.mkdir(parents=True, exist_ok=True)
            name = f"{len(list(folder.iterdir()))}.parquet"
            pq.write_table(build_arrow_table(table, rows), folder / name)
        return str(tmp_path / "landing")

    return write


@contextmanager
def only_footers_readable(paths):
    """Blank the data pages of Parquet files for a while, so that reading their rows would fail."""
    contents = {path: path.read_bytes() for path in paths}
    for path, content in contents.items():
        data_end = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
        path.write_bytes(content[:4] + bytes(data_end - 4) + content[data_end:])
        path.with_name(f".{path.name}.crc").unlink()
    yield
    for path, content in contents.items():
        path.write_bytes(content)


def test_a_late_award_reads_only_the_months_around_it(spark, warehouse, land):
    history = [award(100, day) for day in range(0, 1080, 20)]
    awards.stream_duplicate_awards(spark, land(bronze_awards=history), warehouse)
    parts = list(Path(warehouse.root).glob("*/**/start_month=*/*.parquet"))
    distant = [
        part for part in parts if not "202503" <= part.parent.name[-6:] <= "202509"
    ]
    assert (len(distant), len(parts)) == (56, 70)
    with only_footers_readable(distant):
        landing = land(bronze_awards=[award(900, "2025-06-10")])
        result = awards.stream_duplicate_awards(spark, landing, warehouse)
    assert_matches_crosscheck(result, landing, "stream_duplicate_awards")
    assert result.count() == len(history) - 2


def test_a_late_receipt_reads_only_its_own_partition_of_the_invoices(
    spark, warehouse, land
):
    ids = range(0, 200_000, 2000)
    landing = land(
        fact_purchase_order=[{"po_id": po_id, "po_amount": 5} for po_id in ids],
        fact_goods_receipt=[],
        fact_invoice=[{"po_id": po_id, "invoice_amount": 5} for po_id in ids],
    )
    purchasing.stream_three_way_match(spark, landing, warehouse)
    parts = Path(warehouse.root, purchasing.INVOICE_STATUS).glob("*=*/*.parquet")
    others = [
        part
        for part in parts
        if 0 not in pq.ParquetFile(part).read()["po_id"].to_pylist()
    ]
    assert len(others) == 7
    with only_footers_readable(others):
        land(fact_goods_receipt=[{"po_id": 0, "gr_amount": 5}])
        statuses = purchasing.stream_three_way_match(spark, landing, warehouse)
    assert statuses.count() == len(ids)
    assert values(
        statuses.filter("status != 'awaiting_receipt'"), "po_id", "status"
    ) == [(0, "matched")]


def test_a_late_action_reads_only_its_own_partition_of_the_awards(
    spark, warehouse, land
):
    feed = [
        {"award_id": f"A{n}", "recipient_name": "Acme", "award_amount": 1}
        for n in range(100)
    ]
    awards.stream_vendor_concentration(spark, land(award_actions=feed), warehouse)
    parts = Path(warehouse.root, awards.CONTRIBUTIONS).glob("*=*/*.parquet")
    held = {part: pq.ParquetFile(part).read()["award_id"].to_pylist() for part in parts}
    with only_footers_readable([part for part in held if "A0" not in held[part]]):
        landing = land(
            award_actions=[{**feed[0], "action_id": 999, "recipient_name": "Bolt"}]
        )
        totals = awards.stream_vendor_concentration(spark, landing, warehouse)
    assert len(held) == 8
    assert values(totals, "recipient_name_clean", "total_spend") == [
        ("ACME", 99),
        ("BOLT", 1),
    ]


def test_new_limits_apply_to_the_findings_of_earlier_batches(spark, warehouse, land):
    landing = land(bronze_awards=[award(100, day) for day in (0, 3, 20)])
    for days, gaps in ((30, [3, 17]), (5, [3]), (1, []), (30, [3, 17])):
        limits = Thresholds(duplicate_days=days)
        flagged = awards.stream_duplicate_awards(spark, landing, warehouse, limits)
        assert values(flagged, "days_since_prev") == gaps


def test_a_stream_refuses_files_that_lack_a_column(spark, tmp_path, warehouse):
    entries = build_arrow_table("fact_journal_entry", [{"created_by": 1}]).drop_columns(
        "approved_by"
    )
    pq.write_table(entries, tmp_path / "fact_journal_entry.parquet")
    with pytest.raises(SchemaMismatchError, match="approved_by is missing"):
        ledger.stream_journal_alerts(spark, str(tmp_path), warehouse)
