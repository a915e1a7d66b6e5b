"""Test that the CLI parses arguments into the expected types and passes them to the jobs."""

import re
from datetime import datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from pathlib import Path

import pytest

from cartwright.cli import build_parser, main
from cartwright.jobs import discover_jobs
from cartwright.model.shop import CUSTOMERS
from cartwright.sources.scratch import get_scratch_root
from tests.support.comparison import collect_sorted_rows, read_stored_rows

JOBS = discover_jobs()


def test_help_includes_docstring_summary_for_every_job(capsys):
    parser = build_parser(JOBS)
    for name, job in JOBS.items():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert job.__doc__.splitlines()[0] in capsys.readouterr().out


def test_documented_jobs_match_discovered_jobs():
    jobs_doc = (Path(__file__).parent.parent / "docs" / "jobs.md").read_text("utf-8")
    assert set(re.findall(r"^\| `(\w+)`", jobs_doc, re.MULTILINE)) == JOBS.keys()


@pytest.mark.parametrize(
    ("command", "name", "value"),
    [
        ("catalog_filter in --band 0.10 5", "band", [Decimal("0.1"), 5]),
        ("audit_check_rules in --strict", "strict", True),
        ("place_orders in --now 2026-07-01T08:00", "now", datetime(2026, 7, 1, 8)),
        ("frequent_product_sets in --min-share 0.002", "min_share", Fraction(1, 500)),
        ("stream_paid_to_shipped in --within 36h", "within", timedelta(hours=36)),
        ("stream_order_state in --max-files 2", "max_files", 2),
        ("mark_orders_checked in --order-numbers 1 2", "order_numbers", ["1", "2"]),
    ],
)
def test_options_are_parsed_to_expected_types(command, name, value):
    assert getattr(build_parser(JOBS).parse_args(command.split()), name) == value


def test_invalid_number_is_usage_error(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["customer_revenue_report", "in", "--ratio", "most"])
    assert "'most' is not a number" in capsys.readouterr().err


def test_failed_job_exits_with_error_message(spark, awkward_dir):
    with pytest.raises(SystemExit, match=r"audit_check_rules: \d+ violations"):
        main(["audit_check_rules", awkward_dir, "--strict"])


def test_report_applies_all_options_and_saves_result(spark, shop, tmp_path):
    shop.product(1, category="books")
    for key in (1, 2, 3):
        shop.customer(key, rating=1)
        shop.order(key, key, paid_at=datetime(2020, 1, 1))
        shop.line(key, 1, unit_price=10**key)
        shop.event(key, "settled")
    filters = (
        "--start 2020-01-01 --end 2020-01-02 --categories Books --event-types SETTLED"
    )
    options = f"{filters} --min-rating 1 --ratio 0 --limit 2".split()
    report_path = str(tmp_path / "report")

    main(["customer_revenue_report", shop.write(), *options, "--save-to", report_path])
    assert collect_sorted_rows(
        spark.read.parquet(report_path).select("pos", "customer_id")
    ) == [(1, 3), (2, 2)]


def test_job_publishes_tables_and_cleans_up_scratch_files(spark, shop, out_dir, capsys):
    shop.customer(1)
    scratch_before = set(Path(get_scratch_root(spark)).glob("*"))
    assignment = "full_name=if(id = 1, 'Renamed', '')"
    main(
        [
            "update_rows",
            shop.write(),
            "shop_customers",
            assignment,
            "--out-dir",
            out_dir,
        ]
    )
    assert "Renamed" in capsys.readouterr().out
    assert read_stored_rows(spark, out_dir, CUSTOMERS, "full_name") == [("Renamed",)]
    assert set(Path(get_scratch_root(spark)).glob("*")) == scratch_before
