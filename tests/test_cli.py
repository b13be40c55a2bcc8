"""End-to-end CLI tests on one morning of synthetic trades."""

import json
from decimal import Decimal

import pytest

from tests.support import DAY
from tradebars import cli


def morning() -> list[tuple]:
    """Return 50 trades. Six have three-digit seconds, so they pass validation but fail to load."""
    return [
        ("t-1", "VCB", "85.50", 1000, "10:00:00"),
        ("t-2", "FPT", "120.30", 2000, "10:00:15"),
        ("t-3", "VNM", "68.20", 1500, "10:00:30"),
        ("t-4", "HPG", "27.80", 5000, "10:00:45"),
        *[(f"t-{n}", "VCB", f"85.{n}0", 100 * n, f"10:00:0{n}") for n in range(5, 16)],
        *[
            (f"tcb-{n}", "TCB", f"32.{n:02}", 200 * n, f"10:30:{2 * n:02}")
            for n in range(1, 21)
        ],
        *[
            (f"gas-{n}", "GAS", f"78.{n:02}", 100 * n, f"10:31:{3 * n:02}")
            for n in range(1, 16)
        ],
    ]


def write_request_bodies(path, trades) -> str:
    field_names = ("eventId", "symbol", "price", "volume", "eventTime")
    bodies = (
        dict(zip(field_names, (*values, f"{DAY}T{time}"))) for *values, time in trades
    )
    path.write_text("".join(json.dumps(body) + "\n" for body in bodies))
    return f"--source {path} --source-format lines"


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("morning")
    source_args = write_request_bodies(base_dir / "bodies.jsonl", morning())
    for command in ("list-symbols", f"load {source_args}", f"load {source_args}"):
        cli.main(f"{command} --warehouse {base_dir}/warehouse".split(), spark)
    return f"{base_dir}/warehouse"


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a command and returns its stdout lines, parsing JSON objects."""

    def run_command(command: str) -> list:
        capsys.readouterr()
        cli.main(command.split(), spark)
        lines = capsys.readouterr().out.splitlines()
        return [
            json.loads(line, parse_float=Decimal) if line.startswith("{") else line
            for line in lines
        ]

    return run_command


def test_report_returns_expected_bars(run, loaded):
    price_columns = ("open_price", "max_price", "min_price", "close_price", "avg_price")
    actual = [
        " ".join(
            str(bar[name])
            for name in ("symbol", *price_columns, "total_volume", "trade_count")
        )
        for bar in run(f"report --warehouse {loaded}")
    ]
    assert actual == [
        "GAS 78.0100 78.1500 78.0100 78.1500 78.0800 12000 15",
        "TCB 32.0100 32.2000 32.0100 32.2000 32.1050 42000 20",
        *actual[2:],
    ]
    assert sorted(actual[2:]) == [
        "FPT 120.3000 120.3000 120.3000 120.3000 120.3000 2000 1",
        "HPG 27.8000 27.8000 27.8000 27.8000 27.8000 5000 1",
        "VCB 85.5000 85.9000 85.5000 85.9000 85.6667 4500 6",
        "VNM 68.2000 68.2000 68.2000 68.2000 68.2000 1500 1",
    ]


@pytest.mark.parametrize(
    ("filters", "symbols"),
    [
        ("--symbol vcb", "VCB"),
        ("--symbol vcb --size 50", "VCB"),
        ("--symbol NOWHERE", ""),
        (f"--start {DAY}T09:00 --end {DAY}T11:00", "FPT GAS HPG TCB VCB VNM"),
        (f"--start {DAY}T10:30:01", "GAS"),
        ("--start 2026-04-03T00:00", ""),
        ("--min-price 80", "FPT VCB"),
        ("--max-price 50", "HPG TCB"),
        ("--min-price 60 --max-price 90", "GAS VCB VNM"),
        (f"--symbol VCB --start {DAY}T09:00 --min-price 80 --max-price 95", "VCB"),
    ],
)
def test_report_filters(run, loaded, filters, symbols):
    bars = run(f"report --warehouse {loaded} {filters}")
    assert sorted(bar["symbol"] for bar in bars) == symbols.split()


def test_second_page_includes_pagination_totals(run, loaded):
    (bar,) = run(f"report --warehouse {loaded} --page 1 --size 5 --sort symbol")
    assert [bar[name] for name in ("symbol", "total_rows", "total_pages")] == [
        "VNM",
        6,
        2,
    ]


def test_status_and_jobs_after_loading_twice(run, loaded):
    layer_counts, job_stats = run(f"status --warehouse {loaded}")
    assert (
        layer_counts["raw_rows"],
        layer_counts["fact_rows"],
        layer_counts["waiting_jobs"],
    ) == (44, 6, 0)
    assert (job_stats["total"], job_stats["success_pct"]) == (6, 100)
    first_job, _ = run(f"jobs --warehouse {loaded} --status success --size 2")
    (fetched_job,) = run(f"job {first_job['job_id']} unknown --warehouse {loaded}")
    assert fetched_job["time_bucket"] == first_job["time_bucket"]


def test_query_and_export_read_from_warehouse(spark, run, loaded, tmp_path):
    (path,) = run(f"query layer_reconcile --inputs {loaded} --output {tmp_path}/audit")
    assert spark.read.parquet(path).filter("in_sync").count() == 6
    (path,) = run(f"export --warehouse {loaded} --symbol hpg --output {tmp_path}/bars")
    assert tuple(spark.read.parquet(path).select("sector", "exchange").first()) == (
        "Steel",
        "HOSE",
    )


def test_publish_stream_work_and_replay(run, tmp_path):
    warehouse_arg = f"--warehouse {tmp_path}/warehouse"
    topic_arg = f"--topic {tmp_path}/topic"
    trades = [*morning()[:2], ("x", "VCB", "-1", 1, "10:00")]
    source_args = write_request_bodies(tmp_path / "bodies.jsonl", trades)
    (tmp_path / "listing.csv").write_text(
        'symbol,company_name,sector,exchange\nvcb,"A, B",,\n'
    )

    assert run(f"publish {warehouse_arg} {source_args} {topic_arg}") == [
        "accepted 2 trades"
    ]
    run(
        f"stream {warehouse_arg} {topic_arg} --checkpoint {tmp_path}/checkpoint --land-only"
    )
    (before,) = run(f"snapshot {warehouse_arg}")
    assert run(f"work {warehouse_arg} --run one") == ["ran 2 jobs"]
    (after,) = run(f"snapshot {warehouse_arg}")
    assert [
        (snapshot["queue_ready"], snapshot["queue_dead"])
        for snapshot in (before, after)
    ] == [(2, 0), (0, 2)]
    assert "failing" in "".join(
        run(f"query backlog_alerts --inputs {tmp_path}/warehouse")
    )
    assert run(f"list-symbols {warehouse_arg} --listing {tmp_path}/listing.csv") == [
        "listed 1 symbols"
    ]
    assert run(f"replay-dead {warehouse_arg} --run two") == ["replayed 2 jobs"]
    assert run(f"purge-dead {warehouse_arg}") == ["cleared 1 dead letters"]
    assert run(f"compact {warehouse_arg}")
    run(f"renew-latest {warehouse_arg}")
    run(f"renew-latest {warehouse_arg} --symbol vcb")
    assert [bar["symbol"] for bar in run(f"report {warehouse_arg}")] == ["VCB"]
