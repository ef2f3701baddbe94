"""Tests for study output files, restart behaviour and the command-line interface."""

from __future__ import annotations

import csv
import json
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error

from tests.shops import CATALOGUE, HONEY, HOSE, LAMP, TEA, header, lines, write_shop
from tests.support import SimulatedFailure, assert_same_rows
from tillwise import cli
from tillwise.operators.rules import rules_from_supports
from tillwise.plans.archive import itemset_file_import
from tillwise.plans.baskets import basket_table_build, basket_table_studies
from tillwise.plans.cross_selling import product_rules
from tillwise.plans.quality import input_quality_report
from tillwise.plans.release import current_release, study_release_audit
from tillwise.plans.studies import (
    CATEGORY_STUDY,
    GROWTH_FILE,
    PAYMENT_STUDY,
    REFUND_STUDY,
    category_study,
    growth_top_json,
    refund_study,
    run_all_studies,
)
from tillwise.sources import reports
from tillwise.sources.files import Location
from tillwise.sources.tables import SchemaError
from tillwise.sources.workspace import resolve_output_dir, resolve_work_dir
from tillwise.streaming.orders import stream_basket_assembly

RULE_HEADER = (
    "antecedents,consequents,antecedent support,consequent support,support,confidence,lift,representativity,"
    "leverage,conviction,zhangs_metric,jaccard,certainty,kulczynski\n"
)


def write_four_order_shop(folder: Path, last=(HOSE,)) -> str:
    headers = [
        header(1, datetime(2023, 1, 6), status="refunded"),
        header(2, datetime(2023, 4, 3)),
        header(3, datetime(2023, 5, 1), payment=None),
        header(4, None),
    ]
    order_lines = (
        lines(1, [TEA, LAMP]) + lines(2, [TEA, LAMP]) + lines(3, [TEA]) + lines(4, last)
    )
    return write_shop(
        folder, order_headers=headers, order_lines=order_lines, **CATALOGUE
    )


def read_result_files(folder: Path) -> dict[str, str]:
    files = (path for path in folder.rglob("[!.]*.*") if path.is_file())
    return {str(path.relative_to(folder)): path.read_bytes().decode() for path in files}


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory) -> Path:
    """Run all studies on four orders without interruption and return the output directory."""
    folder = tmp_path_factory.mktemp("finished")
    run_all_studies(spark, write_four_order_shop(folder / "in"), str(folder / "out"))
    return folder / "out"


def test_itemset_and_rule_files(finished):
    files = read_result_files(finished)
    assert len(files) == 10
    itemsets = files["category_frequent_itemsets.csv"]
    assert itemsets.startswith(
        'itemsets,support\npantry,0.75\n"pantry, pantry_tea",0.75\n'
    )
    assert (
        '"tea, 支付方式_coins",0.5\n'
        in files["payment_and_category_frequent_itemsets.csv"]
    )
    assert (
        '"STATUS_refunded, tea, 灯笼",1.0\n'
        in files["refund_analysis_frequent_itemsets.csv"]
    )

    assert files["category_association_rules.csv"].startswith(RULE_HEADER)
    rules = {
        (row[0], row[1]): row
        for row in csv.reader(files["category_association_rules.csv"].splitlines())
    }
    assert ("pantry_tea", "pantry") not in rules and (
        "pantry",
        "pantry_tea",
    ) not in rules
    assert float(rules["节庆, 节庆_灯笼", "pantry"][9]) == float("inf")


def test_seasonal_and_growth_files(finished):
    files = read_result_files(finished)
    assert (
        files["seasonal/monthly_trend.csv"]
        == "year_month,count\n2023-01,1\n2023-04,1\n2023-05,1\n"
    )
    assert (
        files["seasonal/quarterly_stats.csv"]
        == "year_quarter,count\n2023Q1,1\n2023Q2,2\n"
    )
    assert (
        files["seasonal/weekly_density.csv"]
        == "day_of_week,count\nFriday,1\nMonday,2\n"
    )
    assert json.loads(files["category/top_categories.json"]) == [
        {"categories": "tea", "growth_rate": 0.5},
        {"categories": "灯笼", "growth_rate": 0.0},
    ]


def test_growth_json_matches_written_file(spark, finished):
    document = growth_top_json(spark, str(finished.parent / "in")).first().json
    assert document == read_result_files(finished)[GROWTH_FILE].strip()


def test_rules_derived_from_itemset_file_match_written_rules(spark, finished):
    folder = Location(spark, str(finished))
    written_rules = reports.read_rules(folder / PAYMENT_STUDY.rule_file)
    derived_rules = rules_from_supports(
        reports.read_itemsets(folder / PAYMENT_STUDY.itemset_file), 0.2
    )
    assert written_rules.count() > 0
    assert_same_rows(
        derived_rules.select(*written_rules.columns).collect(), written_rules.collect()
    )


def test_restart_skips_completed_studies(spark, finished, tmp_path, monkeypatch):
    shop = write_four_order_shop(tmp_path / "in")
    output_dir = tmp_path / "out"
    write_rules = reports.write_rules

    def fail_on_refund_rules(rules, file):
        if file.name.startswith("refund"):
            raise SimulatedFailure
        write_rules(rules, file)

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(reports, "write_rules", fail_on_refund_rules)
        run_all_studies(spark, shop, str(output_dir))
    mtimes = {
        name: (output_dir / name).stat().st_mtime_ns
        for name in read_result_files(output_dir)
    }
    assert len(mtimes) == 5

    run_all_studies(spark, shop, str(output_dir))
    assert read_result_files(output_dir) == read_result_files(finished)
    assert [
        name
        for name in mtimes
        if (output_dir / name).stat().st_mtime_ns != mtimes[name]
    ] == [REFUND_STUDY.itemset_file]

    run_all_studies(
        spark,
        write_four_order_shop(tmp_path / "in", last=(HONEY, TEA)),
        str(output_dir),
    )
    assert "pantry_honey" in read_result_files(output_dir)[CATEGORY_STUDY.itemset_file]


def test_rerun_on_empty_input_overwrites_files_with_header_only(
    spark, tmp_path, empty_shop
):
    refund_study(spark, write_four_order_shop(tmp_path / "in"), str(tmp_path / "out"))
    refund_study(spark, empty_shop, str(tmp_path / "out"))
    assert read_result_files(tmp_path / "out") == {
        REFUND_STUDY.itemset_file: "itemsets,support\n",
        REFUND_STUDY.rule_file: RULE_HEADER,
    }


def test_failed_write_preserves_existing_file(spark, tmp_path):
    file = Location(spark, str(tmp_path / "report.csv"))
    reports.write_csv(spark.range(2), file, ["id"])
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        reports.write_csv(
            spark.range(2).select((1 / col("id")).alias("id")), file, ["id"]
        )
    assert read_result_files(tmp_path) == {"report.csv": "id\n0\n1\n"}
    assert not list(tmp_path.glob("_staging*"))


@pytest.mark.parametrize("name", ["sales", "sales/month=4"])
def test_replace_table_commits_only_on_success_and_keeps_backup(spark, tmp_path, name):
    def read_ids(folder):
        return sorted(pq.read_table(folder)["id"].to_pylist())

    table = Location(spark, str(tmp_path)) / name
    original_df = reports.replace_table(spark.range(3), table)
    with pytest.raises(Exception, match="stopped by the test"):
        reports.replace_table(
            original_df.where(raise_error("stopped by the test").cast("boolean")), table
        )
    assert read_ids(tmp_path / "sales") == [0, 1, 2] and [
        entry.name for entry in tmp_path.iterdir()
    ] == ["sales"]

    reports.replace_table(original_df.selectExpr("id + 10 AS id"), table)
    (backup_dir,) = tmp_path.glob(f"_replaced/*/{name}")
    assert (read_ids(tmp_path / "sales"), read_ids(backup_dir)) == (
        [10, 11, 12],
        [0, 1, 2],
    )


def test_invalid_schema_fails_before_writing_output(spark, tmp_path):
    shop = write_four_order_shop(tmp_path / "in")
    pq.write_table(pa.table({"leaf": [1]}), Path(shop, "taxonomy.parquet"))
    with pytest.raises(
        SchemaError, match="taxonomy.leaf is bigint.*taxonomy.parent is missing"
    ):
        run_all_studies(spark, shop, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "job", [category_study, basket_table_build, product_rules, stream_basket_assembly]
)
def test_renamed_column_fails_job_and_preserves_existing_output(
    spark, finished, tmp_path, job
):
    lines_path = Path(write_four_order_shop(tmp_path), "order_lines.parquet")
    pq.write_table(
        pq.read_table(lines_path).rename_columns({"product_id": "article"}), lines_path
    )
    mtimes = {path: path.stat().st_mtime_ns for path in finished.rglob("*")}
    with pytest.raises(SchemaError, match="order_lines.product_id is missing"):
        job(spark, str(tmp_path), str(finished))
    assert mtimes == {path: path.stat().st_mtime_ns for path in finished.rglob("*")}


def test_release_publishes_only_valid_output(
    spark, finished, tmp_path, empty_shop, monkeypatch
):
    shop = write_four_order_shop(tmp_path / "in")
    output_dir = tmp_path / "out"
    assert all(
        row.passed
        for row in study_release_audit(spark, shop, str(output_dir)).collect()
    )
    first_release = current_release(Location(spark, str(output_dir)))

    assert all(
        row.passed
        for row in study_release_audit(spark, empty_shop, str(output_dir)).collect()
    )
    write_csv = reports.write_csv

    def write_csv_without_may(df, file, order):
        write_csv(
            df.where("year_month != '2023-05'") if "year_month" in df.columns else df,
            file,
            order,
        )

    monkeypatch.setattr(reports, "write_csv", write_csv_without_may)
    failed_checks = study_release_audit(spark, shop, str(output_dir)).where(
        "NOT passed"
    )
    assert_same_rows(
        failed_checks.collect(), [("quarter_sum", "2023Q2", 2.0, 1.0, False)]
    )
    assert len(list(output_dir.glob("releases/*/HELD_BACK"))) == 2
    assert current_release(Location(spark, str(output_dir))) == first_release
    assert read_result_files(Path(first_release.path)) == read_result_files(finished)


def test_basket_table_rebuild_overwrites_only_target_partition(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    basket_table_build(spark, write_four_order_shop(tmp_path / "in"), output_dir)
    updated_shop = write_shop(
        tmp_path / "changed",
        order_headers=[
            header(2, datetime(2023, 4, 30, 23, 59)),
            header(3, datetime(2023, 5, 1)),
        ],
        order_lines=lines(2, [HONEY]) + lines(3, [HONEY]),
        **CATALOGUE,
    )
    basket_table_build(spark, updated_shop, output_dir, month="unknown")
    table = basket_table_build(spark, updated_shop, output_dir, month="2023-04")
    assert_same_rows(
        table.select("order_id", "year_month", "leaves").collect(),
        [
            (1, "2023-01", ["tea", "灯笼"]),
            (2, "2023-04", ["honey"]),
            (3, "2023-05", ["tea"]),
        ],
    )


def test_studies_of_recent_months_run_from_basket_table_without_raw_orders(
    spark, tmp_path
):
    basket_table_build(spark, write_four_order_shop(tmp_path / "in"), str(tmp_path))
    catalogue_only_shop = write_shop(tmp_path / "catalogue", **CATALOGUE)
    actual = basket_table_studies(
        spark, catalogue_only_shop, str(tmp_path), since="2023-05"
    )
    category_rows = [
        ("category_study", itemset, 1, 1.0)
        for itemset in ("pantry", "pantry_tea", "pantry, pantry_tea")
    ]
    assert_same_rows(
        actual.collect(), [*category_rows, ("payment_study", "tea", 1, 1.0)]
    )


def test_itemset_import_quarantines_invalid_and_duplicate_rows(
    spark, tmp_path, empty_shop
):
    # The invalid rows are synthetic test data.
    (tmp_path / "old.csv").write_text(
        "run_id,line_no,study,itemsets,support\n"
        '1,2,payment,"b, a",0.5\n'
        "1,3,payment,\"frozenset({'a', 'b'})\",0.4\n"
        "1,4,payment,frozenset({'a',0.6\n"
        "1,5,payment,a,many\n"
    )
    itemset_file_import(
        spark, empty_shop, str(tmp_path), files=str(tmp_path / "old.csv")
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "itemsets")).collect(),
        [(1, 2, "payment", ["a", "b"], 0.5)],
    )
    quarantine = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "line_no", "outcome"
    )
    assert_same_rows(
        quarantine.collect(), [(3, "repeat"), (4, "bad_text"), (5, "bad_support")]
    )


def test_quality_report_writes_failing_keys(spark, tmp_path):
    shop = write_shop(
        tmp_path / "in",
        order_headers=[header(1), header(1), header(2, payment=None)],
        order_lines=lines(1, [TEA, 99]) + lines(3, [None]),
        **CATALOGUE,
    )
    input_quality_report(spark, shop, str(tmp_path))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "failures")).collect(),
        [
            ("header_repeats", 1, None),
            ("no_payment", 2, None),
            ("no_lines", 2, None),
            ("unknown_product", 1, 2),
            ("no_header", 3, 1),
            ("no_product", 3, 1),
        ],
    )


def test_cli_forwards_options_to_job(spark, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    save_dir = str(tmp_path / "saved")
    cli.main(
        [
            "growth_study",
            write_four_order_shop(tmp_path / "in"),
            str(tmp_path / "out"),
            "--top",
            "1",
            "--save",
            save_dir,
        ]
    )
    assert "tea" in capsys.readouterr().out
    assert_same_rows(spark.read.parquet(save_dir).collect(), [(1, "tea", 0.5)])
    assert list(read_result_files(tmp_path / "out")) == [GROWTH_FILE]


def test_output_defaults_to_shared_work_dir(spark):
    assert resolve_output_dir(spark, None, "job").parent.path == spark.conf.get(
        "spark.checkpoint.dir"
    )


def test_cluster_requires_shared_work_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        resolve_work_dir(SimpleNamespace(sparkContext=context, conf={}))
