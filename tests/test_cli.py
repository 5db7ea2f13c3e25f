"""Tests for the command-line interface."""

import json
import shlex
from concurrent.futures import ThreadPoolExecutor

import pytest

from firmsift import cli
from tests.support import read_sheet

# Maps each command line to an expected output table, relative to the output folder.
COMMANDS = {
    "month-export --data DATA --output OUT --max-pages 3": "companies",
    "merge-stored --data DATA --output OUT --source-dirs a b": "companies",
    "workflow --data DATA --output OUT --store OUT/store --end-page 3": "enriched/companies",
    "sheet --input DATA/company_rows.parquet --output OUT": "",
    "capital --data DATA --output OUT": "",
    "import-checkpoints DATA --store OUT/store --output OUT": "unreadable_checkpoints",
    "export-checkpoint --store OUT/store --output OUT/saved": "saved",
    "retry --data DATA --store OUT --start-from DATA/lookup_store.parquet --reopen not_found": "",
    "publish-store --data DATA --store OUT/store --output OUT --keep 0": "results",
    "profiles --data DATA --store OUT/store --output OUT": "",
    "deliver --data DATA --store OUT/store --output OUT/month --cutoff 2026-03-08": "month",
    "displaced --data DATA --output OUT": "",
    "zones --data DATA --output OUT": "zones",
    "industries --data DATA --store OUT/store --output OUT": "catalogue",
    "pacing --data DATA --output OUT --rate 1": "",
    "refilter DATA --report OUT": "files",
    "query zone_filter --data DATA --output OUT --format csv": "",
    "follow-month-export --data DATA --output OUT": "companies",
    "follow-page-export --data DATA --output OUT --sheets": "pages",
    "follow-pages --data DATA --output OUT --sheets": "pages",
    "follow-merge --data DATA --output OUT": "companies",
    "follow-enrich --data DATA --output OUT --store OUT/store": "companies",
    "follow-lookups --data DATA --output OUT --store OUT/store --format csv": "companies",
    "follow-checkpoints --data DATA --output OUT --store OUT/store": "store",
    "follow-details --data DATA --output OUT": "records",
    "follow-frontier --data DATA --output OUT": "queue",
    "follow-health --data DATA --output OUT": "hours",
}
FIXED_PATH_COMMANDS = "publish-store", "profiles", "deliver"


@pytest.mark.usefixtures("many_partitions")
def test_cli_chains_export_merge_and_enrich_via_csv(sample, tmp_path, capsys):
    def run_cli(*args):
        cli.main([str(arg) for arg in args])
        return json.loads(capsys.readouterr().out)

    run_cli("page-export", "--data", sample.folder, "--output", tmp_path, "--sheets")
    run_cli(
        "merge", tmp_path / "sheets", "--output", tmp_path / "merged", "--format", "csv"
    )
    report = run_cli(
        *(
            "enrich",
            "--input",
            tmp_path / "merged/companies",
            "--input-format",
            "csv",
            "--data",
            sample.folder,
        ),
        *(
            "--store",
            tmp_path / "store",
            "--start-from",
            f"{sample.folder}/lookup_store.parquet",
        ),
        *("--output", tmp_path / "enriched", "--format", "csv"),
    )
    expected = [
        (*row[2:13], str(row[1]), *row[13:])
        for row in sample.expected("crawl_to_enriched")
    ]
    assert read_sheet(report["companies"])[1] == expected

    report = run_cli(
        "publish",
        tmp_path / "pages",
        "--output",
        tmp_path / "plain",
        "--format",
        "csv",
        "--compact",
    )
    header, records = read_sheet(report["files"])
    assert header[:3] == ["page_no", "output_name", "row_no"]
    assert sorted(records) == sorted(
        tuple(map(str, row)) for row in sample.expected("page_batch_export")
    )


@pytest.mark.usefixtures("spark")
def test_remaining_commands_write_output_tables(hostile, tmp_path):
    def run_and_check_output(command):
        output = tmp_path / command.split()[0]
        cli.main(
            [
                arg.replace("DATA", hostile.folder).replace("OUT", str(output))
                for arg in shlex.split(command)
            ]
        )
        success_glob = (
            "part-*.parquet"
            if command.startswith(FIXED_PATH_COMMANDS)
            else "*/_SUCCESS"
        )
        return any((output / COMMANDS[command]).glob(success_glob))

    with ThreadPoolExecutor(4) as pool:
        assert dict(
            zip(COMMANDS, pool.map(run_and_check_output, COMMANDS), strict=True)
        ) == dict.fromkeys(COMMANDS, True)


@pytest.mark.usefixtures("spark")
def test_missing_folder_prints_error_and_exits_nonzero(tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["refilter", str(tmp_path / "absent")])
    assert "firmsift: no such folder" in capsys.readouterr().err
