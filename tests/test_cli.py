import pytest

from kithbook.cli import main
from tests.support import at, collect_rows


def test_list_prints_command_descriptions(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert {"run_all_in_order", "contact_360", "stream_lead_stage"} <= set(descriptions)
    assert descriptions["orders_by_status"] == "All orders of one status."


def test_report_reads_upstream_job_output(spark, tables, output, tmp_path):
    source = tables(
        customer_orders=[{"customer_id": 7, "status": "Pending"}],
        order_updates=[{"order_id": 1, "status": "Paid"}],
    )
    clock = "2025-02-03T04:00:00+01:00"
    main(
        ["update_order_status", "--input", source, "--output", output, "--clock", clock]
    )
    save_path = str(tmp_path / "saved")
    options = [
        "--input",
        source,
        "--after",
        output,
        "--set",
        "customer_id=7",
        "--save",
        save_path,
    ]
    main(["orders_for_customer", *options])
    result = collect_rows(spark.read.parquet(save_path), "status", "updated_at")
    assert result == [("Paid", at("2025-02-03T03:00"))]


@pytest.mark.parametrize(
    "arguments",
    [
        ["horoscope", "--input", "x"],
        ["hot_leads"],
        ["upsert_contacts", "--input", "x", "--output", "y"],
        ["hot_leads", "--input", "x", "--output", "y"],
        ["hot_leads", "--input", "x", "--interval", "1 minute"],
        ["customer_tiers", "--input", "x", "--set", "gold=lots"],
    ],
)
def test_invalid_arguments_exit_with_error_message(arguments, capsys):
    with pytest.raises(SystemExit):
        main(arguments)
    assert "error:" in capsys.readouterr().err
