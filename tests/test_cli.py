import pytest

from tests.support import make_order_line, write_csv, write_tables
from tillroll import cli


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("inputs")
    write_csv(data_dir / "orders.csv")
    return write_tables(
        data_dir,
        order_lines=[make_order_line(), make_order_line(landed_at="2024-07-01")],
        order_csv=[("a.csv", 1, b"1,A,MUG,1,5/1/2024 10:00,2.5,1,France")],
        product_loads=[("2024-02-01", "France", "A", "MUG", "Low", "10", 1, 6)],
        customer_loads=[("2024-02-01", 1, "France", "10", 1, "2024-01-01")],
    )


CLI_INVOCATIONS = [
    "query top_spenders {data} --output {out}",
    "summarize-files {data}/*.csv --output {out}",
    "summarize-files {lines} --output {out}",
    "compact-files {lines} {out}",
    "ingest-by-header {data}/orders.csv {out} {out}-rejects --bad-headers fail",
    "detect-file-schemas {data}/order_csv.parquet --output {out}",
    "drop-redeliveries {lines} {out}",
    "ingest-basic {data}/orders.csv {out} {out}-rejects",
    "ingest-strict {data}/order_csv.parquet {out} {out}-rejects",
    "quarantine-rejects {data}/order_csv.parquet {out}",
    "repair-timestamps {data}/legacy_lines.parquet {out}",
    "store-top-products {lines} {out} --wait-seconds 0.5",
    "store-customer-metrics {lines} {out}",
    "transform-strict {lines} {out} {out}-customers",
    "store-tiered-sales {lines} {out} --lookup {data}/country_tiers.parquet",
    "append-documents {customers} {out} --batch monday",
    'append-documents {customers} {out} --file-format csv --options {{"sep":"|"}}',
    "upsert-documents {customers} {out}",
    "load-table {customers} {out} customers",
    "build-star {lines} {data}/orders.csv {data}/legacy_lines.parquet {out} {out}-rejects --database star",
    "load-table-by-date {customers} {out} customers --database stores; list-superseded {out}/customers --keep 1",
    "build-warehouse {data}/product_loads.parquet {customers} {out} --match exact",
    "snapshot {customers} {out} --strategy values",
    "repair-snapshot {customers} {out} --add 2024-02-01",
    "merge-metrics {lines} {out}-table; show {out}-table --output {out}",
    "build-daily-revenue {lines} {out}; backfill-daily-revenue {lines} {out} 2024-05-01 2024-05-31",
    "run-to-documents {data}/order_csv.parquet {out}-runs {out} monday",
    "run-to-warehouse {data}/order_csv.parquet {out}-runs {out} monday",
    "run-to-marts {data}/order_csv.parquet {out}-runs {out} monday",
    "sketch-customers {lines} {out}",
    "sample-customers {lines} {out} --fraction 1",
    "stream products {lines}* {out} --files-per-batch 1",
]


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize("calls", CLI_INVOCATIONS, ids=lambda calls: calls.split()[0])
def test_every_command_writes_output(inputs, tmp_path, calls):
    paths = {
        "lines": f"{inputs}/order_lines.parquet",
        "customers": f"{inputs}/customer_loads.parquet",
    }
    for command in calls.split(";"):
        assert (
            cli.main(
                [
                    arg.format(data=inputs, out=tmp_path / "out", **paths)
                    for arg in command.split()
                ]
            )
            == 0
        )
    assert list((tmp_path / "out").rglob("part-*"))


@pytest.mark.usefixtures("spark")
def test_invalid_data_and_missing_inputs_return_exit_code_1(inputs, tmp_path, caplog):
    assert (
        cli.main(
            [
                "check-models",
                f"{inputs}/product_loads.parquet",
                f"{inputs}/customer_loads.parquet",
            ]
        )
        == 1
    )
    assert (
        "product_rank at_most_5 (1), products.product_rank between (1)" in caplog.text
    )
    assert cli.main(["store-customer-metrics", f"{inputs}/missing", str(tmp_path)]) == 1


@pytest.mark.usefixtures("spark")
def test_unknown_query_error_lists_available_queries(inputs):
    with pytest.raises(SystemExit, match="cohort_retention"):
        cli.main(["query", "cohorts", inputs])
