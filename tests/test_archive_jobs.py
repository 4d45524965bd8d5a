"""Tests for jobs that read result archives and standalone result files, using pure Python reference readers."""

from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import brute_force
from tests.support.compare import (
    assert_same_rows,
    assert_same_table,
    connect_duckdb,
    read_csv,
    read_report,
    read_stored_table,
    run_job_sql,
)
from tests.support.runs import AWKWARD, parametrize_runs
from tests.support.studies import START, build_arrow_table


@parametrize_runs("archive_inventory")
def test_inventory_lists_members_and_unusable_archives(run):
    expected = [
        (
            *(m[name] for name in run.result.column_names[:-1]),
            m["kind"] and len(m["lines"]),
        )
        for m in brute_force.iter_archive_members(run.data_dir)
    ]
    assert_same_rows(run.result, expected)


@parametrize_runs("plant_result_scan")
def test_plant_scan_parses_all_fields(run):
    rows = brute_force.read_archive_rows(run.data_dir, "KWResults")
    assert run.result.num_columns == 27
    assert_same_rows(
        run.result, [[row[name] for name in run.result.column_names] for row in rows]
    )


@parametrize_runs("hourly_prices_from_archives")
def test_archive_prices_join_each_row_to_all_matching_factors(run):
    with connect_duckdb(
        run.data_dir, **brute_force.read_archived_results(run.data_dir)
    ) as connection:
        expected = connection.sql("""
            SELECT scenario, r.region_id, model_year, hour_no,
                if(isnan(low_cut), NULL, (price + markup + start_cost) * low_cut) AS final_price
            FROM region_results AS r JOIN low_cut_factors USING (model_year, hour_no)
            WHERE hour_no BETWEEN 1 AND 8760
            """).to_arrow_table()
    study_period_rows = [
        row for row in expected.to_pylist() if row["model_year"] <= 2050
    ]
    assert_same_table(
        run.result, expected.from_pylist(study_period_rows, expected.schema)
    )


@parametrize_runs("plant_profit_from_archives")
def test_archive_profits_match_sql_on_parsed_tables(run):
    tables = brute_force.read_archived_results(run.data_dir)
    assert_same_table(
        run.result, run_job_sql("plant_profitability", run.data_dir, **tables)
    )
    unpriced = run_job_sql("unpriced_hours", run.data_dir, **tables)
    reports = [
        read_csv(partition_dir)
        for partition_dir in Path(run.out_dir, "unpriced_hours").glob("scenario=*")
    ]
    assert sum(len(lines) - 1 for lines in reports) == len(
        unpriced["model_year"].drop_null()
    )


@parametrize_runs("study_evaluation_run")
def test_evaluation_matches_fleet_profitability_sql_on_parsed_tables(run):
    tables = brute_force.read_archived_results(run.data_dir)
    assert_same_table(
        run.result, run_job_sql("fleet_profitability", run.data_dir, **tables)
    )


@parametrize_runs("stream_archive_ingest")
def test_archive_stream_ingests_all_rows(run):
    groups = defaultdict(list)
    for kind, measure in (("KWResults", "dispatch_mw"), ("RegResults", "price")):
        for row in brute_force.read_archive_rows(run.data_dir, kind):
            is_valid = 1 <= (row["hour_no"] or 0) <= 8760
            groups[row["scenario"], kind, row["file_year"]].append(
                (1, is_valid, row[measure] or 0)
            )
    assert_same_rows(
        run.result, [(*key, *map(sum, zip(*rows))) for key, rows in groups.items()]
    )


@parametrize_runs(
    "hourly_prices_from_archives",
    "plant_profit_from_archives",
    "plant_result_scan",
    on=[AWKWARD],
)
def test_archive_problems_are_reported(run):
    problems = {
        r["file_path"]: r["status"]
        for r in read_report(run.out_dir, "archive_problems")
    }
    assert problems == {
        "1982/run_a_1982.zip": "unreadable",
        "1982/run_b_1982.zip": "no_match",
        "WS 1+2%/run_a_WS 1+2%.zip": "missing",
        "Ölberg/run_b_Ölberg.zip": "missing",
        "loose only/run_a_loose only.zip": "missing",
        "loose only/run_b_loose only.zip": "missing",
    }


@parametrize_runs("price_analysis_from_files", "yearly_price_report_from_files")
def test_report_side_outputs_match_table_job_sql(run):
    table_name, sql_name = {
        "price_analysis_from_files": ("period_prices", "period_prices"),
        "yearly_price_report_from_files": (
            "price_duration_curves",
            "price_duration_curve",
        ),
    }[run.job]
    rows = run_job_sql("region_result_scan", run.data_dir).to_pylist()
    results = build_arrow_table(
        "region_results", [{**row, "written_at": START} for row in rows]
    )
    expected = run_job_sql(sql_name, run.data_dir, region_results=results)
    assert_same_rows(
        read_stored_table(run.out_dir, table_name).select(expected.column_names),
        expected,
    )


@parametrize_runs("hourly_prices", "hourly_prices_from_archives")
def test_stored_prices_are_ordered_with_nulls_last(run):
    paths = list(Path(run.out_dir).glob("*_prices/scenario=*/*_year=*/*.parquet"))
    assert paths
    for path in paths:
        rows = (
            pq.ParquetFile(path)
            .read(["variant_id", "region_id", "hour_no"])
            .to_pylist()
        )
        sort_keys = [
            [(value is None, value or 0) for value in row.values()] for row in rows
        ]
        assert sort_keys == sorted(sort_keys)
