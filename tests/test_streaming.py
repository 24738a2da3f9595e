"""Each streaming job must match its batch equivalent regardless of arrival order, batch size, restarts or crashes."""

import re
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest
from tests.support import frame, make_order_line, collect_sorted_rows, write_parquet
from tillroll.session import session_settings
from tillroll.sinks.keyed import read_current_snapshot
from tillroll.sinks.versioned import VersionedTable
from tillroll.sources.tables import LINE_TYPES, read_table
from tillroll.streaming import cancellations, ingest, sessions, totals
from tillroll.streaming.landing import Landing

JOBS = {
    "ingest_on_arrival": ingest.clean_on_arrival,
    "stream_distinct_lines": ingest.pass_distinct_lines,
    "stream_customer_rfm": totals.keep_customer_metrics,
    "stream_top_products": totals.keep_product_board,
    "stream_hourly_revenue": totals.keep_hourly_revenue,
    "stream_quality_monitor": totals.keep_file_verdicts,
    "stream_customer_sessions": sessions.keep_customer_sessions,
    "stream_cancellations": cancellations.spot_cancellations,
}


@pytest.fixture
def land(spark, tmp_path):
    """Provide a helper that writes each list of rows to a new file and returns job arguments for one file per batch."""
    landing_dir = tmp_path / "landing"

    def write_files(*files):
        for rows in files:
            write_parquet(landing_dir / "_upload", "order_lines", rows)
            (landing_dir / "_upload").rename(
                landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet"
            )
        return Landing(spark, str(landing_dir), files_per_batch=1), str(
            tmp_path / "output"
        )

    return write_files


def crash_after_next_commit(monkeypatch):
    original_commit = VersionedTable.commit

    def commit_and_crash(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise InterruptedError("simulated crash")

    monkeypatch.setattr(VersionedTable, "commit", commit_and_crash)


def test_late_arriving_sale_merges_sessions_across_month_boundary(land):
    may_sale = make_order_line(invoice_date="2024-05-31 23:40")
    june_sale = make_order_line(invoice_date="2024-06-01 00:40")
    sale_after_gap = make_order_line(
        invoice_date="2024-06-01 01:10:00.000001", invoice_no=None
    )
    assert (
        sessions.keep_customer_sessions(
            *land([may_sale], [june_sale, sale_after_gap])
        ).count()
        == 3
    )
    merged_df = sessions.keep_customer_sessions(
        *land([make_order_line(invoice_date="2024-06-01 00:10", invoice_no="2")])
    )
    assert collect_sorted_rows(
        merged_df, "session_start", "line_count", "invoice_count"
    ) == [
        (datetime(2024, 5, 31, 23, 40), 3, 2),
        (datetime(2024, 6, 1, 1, 10, 0, 1), 1, 0),
    ]


def test_return_matches_previous_month_sale_regardless_of_arrival_order(land):
    sale = make_order_line(invoice_date="2024-05-31 10:00")
    returns = [
        make_order_line(quantity=-1, invoice_date=returned_at)
        for returned_at in ("2024-06-01 10:00", "2024-06-01 10:01")
    ]
    matches_df = cancellations.spot_cancellations(*land([sale], returns, [sale]))
    assert (
        collect_sorted_rows(matches_df, "returned_at")
        == [(datetime(2024, 6, 1, 10),)] * 2
    )


def test_quality_monitor_reports_unreadable_file_and_continues(land, tmp_path):
    job_args = land([make_order_line()] * 100)
    (tmp_path / "landing" / "broken [1].parquet").write_bytes(b"unreadable on purpose")
    assert collect_sorted_rows(
        totals.keep_file_verdicts(*job_args), "source_file", "row_count", "status"
    ) == [
        ("a.csv", 100, "ok"),
        ("broken [1].parquet", 0, "unreadable"),
    ]


@pytest.mark.parametrize("name", JOBS)
def test_empty_landing_zone_produces_empty_table(
    spark, awkward_tables, land, tmp_path, name
):
    (tmp_path / "landing").mkdir()
    extra_args = (
        [read_table(spark, awkward_tables, "country_tiers")]
        if name == "stream_top_products"
        else []
    )
    empty_df = JOBS[name](*land(), *extra_args)
    assert empty_df.count() == 0
    populated_df = JOBS[name](
        *land([make_order_line(), make_order_line(quantity=-1)]), *extra_args
    )
    assert populated_df.count() > 0 and populated_df.dtypes == empty_df.dtypes


@pytest.mark.parametrize(
    ("name", "stored_by", "rows"),
    [
        ("stream_distinct_lines", "invoice_date", 2),
        ("stream_customer_sessions", "session_start", 1),
        ("stream_cancellations", "sold_at", 4),
    ],
)
def test_batch_reads_only_affected_date_partitions(
    land, tmp_path, name, stored_by, rows
):
    earlier_rows, later_rows = (
        [
            make_order_line(invoice_date=f"2024-05-{day} 10:00", quantity=n)
            for n in (1, -1)
        ]
        for day in (10, 13)
    )
    JOBS[name](*land(earlier_rows + later_rows))
    original_contents = {
        file: file.read_bytes()
        for file in (tmp_path / "output").rglob("*=2024-05-10/part-*")
    }
    for file in original_contents:
        file.write_bytes(b"unreadable on purpose".ljust(len(original_contents[file])))
    result_df = JOBS[name](*land(later_rows))
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert (
        original_contents and result_df.filter(f"day({stored_by}) = 13").count() == rows
    )


def test_deduplication_shuffles_once_per_batch(land, monkeypatch, capsys):
    original_stage = VersionedTable.stage
    shuffle_counts = []

    def explain_and_stage(table, df, *args):
        df.explain()
        # Ignore the single-partition exchange for the running sum, which has only one row per day.
        shuffle_counts.append(
            len(
                re.findall(
                    r"- Exchange (?!SinglePartition, ENSURE)", capsys.readouterr().out
                )
            )
        )
        return original_stage(table, df, *args)

    monkeypatch.setattr(VersionedTable, "stage", explain_and_stage)
    initial_rows = [
        make_order_line(),
        make_order_line(**dict.fromkeys(LINE_TYPES)),
        *(make_order_line(**{column: None}) for column in LINE_TYPES),
    ]
    new_rows = [make_order_line(description=text) for text in ("", "mug", "MUG ")] + [
        make_order_line(invoice_date=None, country=None)
    ]
    deduplicated_df = ingest.pass_distinct_lines(
        *land(initial_rows * 2, initial_rows[:7] + new_rows * 2)
    )
    assert shuffle_counts == [1, 1]
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        frame(deduplicated_df.sparkSession, "order_lines", initial_rows + new_rows),
        *LINE_TYPES,
    )


def test_compaction_limits_folder_count_across_batches(spark, land):
    days = [f"2024-05-{day:02d}" for day in range(1, 20)]
    job_args = land(
        *(
            [make_order_line(invoice_date=day), make_order_line(invoice_date=days[0])]
            for day in days
        )
    )
    deduplicated_df = ingest.pass_distinct_lines(*job_args)
    assert collect_sorted_rows(deduplicated_df, "invoice_date") == [
        (datetime.fromisoformat(day),) for day in days
    ]
    table = VersionedTable(spark, job_args[1])
    assert (table.notes["batch"], len(table.version.folders)) == (18, 5)


def test_partition_count_scales_with_backlog_size(spark, land, tmp_path):
    partition_counts = []

    def record_partition_counts(batch_df, batch_id):
        partition_counts.append(
            (
                batch_df.rdd.getNumPartitions(),
                batch_df.distinct().rdd.getNumPartitions(),
            )
        )
        table.append(batch_df.limit(0), batch=batch_id)

    single_core_conf = {
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.shuffle.partitions": "1",
    }
    with session_settings(
        spark,
        single_core_conf | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        table = VersionedTable(spark, str(tmp_path / "output"))
        original_conf = spark.conf.getAll
        for num_files in (8, 24):
            landing = Landing(
                spark,
                land(*([make_order_line(quantity=n)] for n in range(num_files)))[
                    0
                ].path,
            )
            landing.feed(landing.lines(), table, record_partition_counts)
        assert spark.conf.getAll == original_conf
    assert partition_counts == [(2, 2), (6, 6)]


def test_output_is_readable_while_stream_polls_for_new_files(spark, land):
    landing, output_path = land([make_order_line()])
    polling_zone = Landing(spark, landing.path, poll_interval="100 milliseconds")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(totals.keep_customer_metrics, polling_zone, output_path)
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for expected_frequency in (1, 2):
                query.processAllAvailable()
                assert collect_sorted_rows(
                    read_current_snapshot(spark, output_path), "frequency"
                ) == [(expected_frequency,)]
                land([make_order_line()])
        finally:
            query.stop()
