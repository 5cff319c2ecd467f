"""Tests for the three rebuild phases and the CLI, using a synthetic catalogue with hand-computed expected results."""

import csv
from pathlib import Path

import pytest

from pantrylake import schemas, tables
from pantrylake.catalog.reports import compute_empty_name_rate
from pantrylake.cli import get_all_queries, main
from pantrylake.errors import InputError, MissingTableError, PhaseError
from pantrylake.plans.analysis import run_analysis
from pantrylake.plans.extract import load_audit, publish_raw_layer, run_extract
from pantrylake.plans.rebuild import rebuild_catalog
from pantrylake.plans.transform import run_transform
from pantrylake.sources.datasets import read_table, table_path
from pantrylake.sources.incremental import AppendTable
from pantrylake.sources.store import Store
from tests.support import (
    assert_same_rows,
    collect_rows,
    create_dataframe,
    write_dataset,
)

# Code, brand, names as (language, text), error tags, ingredient tags and score.
PRODUCTS = [
    (
        "001",
        "Acme",
        [("main", "Oat Milk"), ("fr", "Lait")],
        None,
        ["en:oats", "en:salt"],
        1,
    ),
    ("002", " ACME ", [("main", " oat milk ")], [], ["en:salt", "en:salt"], 3),
    ("002", "acme ", [("main", "OAT MILK")], ["e1", "e2"], None, None),
    ("004", None, [("main", "Soup")], None, ["fr:sel", None], 0),
    ("005", "  ", [("main", "Soup")], ["e1"], [], 0),
    ("006", "Acme", [], None, ["en:kale"], 0),
    ("007", "Acme", [("fr", "Soupe")], None, ["en:kale"], 0),
    ("008", "Acme", None, None, None, 0),
    (None, "Acme", [("main", "Oat Milk")], None, None, 0),
    ("010", "Bolt", [("main", "Tea"), ("main", "Chai")], None, ["en:green:tea"], 2),
    ("011", "Bolt", [("main", None)], None, None, 2),
    ("012", "Bolt", [("main", " ")], None, None, 2),
    ("013", "a_b", [("main", "c")], None, None, None),
    ("014", "a", [("main", "b_c")], None, None, None),
]
PRODUCT_COLUMNS = (
    "code",
    "brands",
    "product_name",
    "data_quality_errors_tags",
    "ingredients_original_tags",
    "nutriscore_score",
)
INGREDIENT_TEXTS = [
    '["en:salt", "en:salt","en:kale"]',
    '["oats", "en: oats", ""]',
    "[]",
    None,
    '["en:salt, coarse"]',
]

EXPECTED_ROW_COUNTS = {
    tables.BARCODES: 11,
    tables.LOGICAL_PRODUCTS: 5,
    tables.PRODUCT_BARCODES: 8,
    tables.RECIPE_INGREDIENTS: 7,
    tables.PRODUCT_INGREDIENTS: 8,
    tables.INGREDIENT_MATCHES: 10,
    "duplicate_groups": 2,
}
EXPECTED_REPORTS = {
    "barcode_rows": [(11,)],
    "duplicate_groups": [(2,)],
    "missing_brands": [(2, 18.18)],
    "quality_errors": [(3, 27.27)],
    "empty_names": [(0, 0.0)],
    "top_duplicate_groups": [(" ACME ", "oat milk", 3), ("a", "b_c", 2)],
    "nutriscore_variants": [("acme_oat milk", 3, 2), ("a_b_c", 2, 0)],
    "top_ingredients": [
        ("salt", 3),
        ("gretea", 2),
        ("fr:sel", 1),
        ("oats", 1),
        (None, 1),
    ],
    "unmatched_ingredients": [(" oats",), ("coarse",), ("kale",)],
}


@pytest.fixture(scope="module")
def inputs(tmp_path_factory) -> tuple[str, str]:
    input_dir = tmp_path_factory.mktemp("inputs")
    write_dataset(
        input_dir,
        products=[dict(zip(PRODUCT_COLUMNS, product)) for product in PRODUCTS],
    )
    with open(input_dir / "recipes.csv", "w", newline="") as file:
        recipes = [
            (i, "dish", "https://example.org", text)
            for i, text in enumerate(INGREDIENT_TEXTS, 1)
        ]
        csv.writer(file).writerows([schemas.RECIPES, *recipes])
    return table_path(input_dir, "products"), str(input_dir / "recipes.csv")


@pytest.fixture(scope="module")
def built(spark, inputs, tmp_path_factory) -> tuple[Store, list[tuple]]:
    store = Store(spark, str(tmp_path_factory.mktemp("built")))
    return store, collect_rows(rebuild_catalog(spark, *inputs, store.root))


def list_table_files(store: Store, table: str) -> set[Path]:
    return set(Path(store.path(table)).iterdir())


def test_rebuild_returns_metrics_for_all_phases(built):
    _, metrics = built
    assert sorted(metrics) == sorted(
        [
            ("extract", tables.RAW_PRODUCTS, 14),
            ("extract", tables.RAW_RECIPES, 5),
            *[("transform", *metric) for metric in EXPECTED_ROW_COUNTS.items()],
            *[
                ("analysis", *metric)
                for metric in zip(EXPECTED_REPORTS, [11, 2, 2, 3, 0, 2, 2, 5, 3])
            ],
        ]
    )


def test_analysis_returns_expected_reports(built):
    store, _ = built
    assert {
        name: collect_rows(report) for name, report in run_analysis(store).items()
    } == EXPECTED_REPORTS


def test_logical_product_ids_follow_key_order(built):
    store, _ = built
    assert_same_rows(
        store.read(tables.LOGICAL_PRODUCTS),
        [
            (1, "a_b_c", "a", "b_c", 2),
            (2, "acme_oat milk", " ACME ", "oat milk", 3),
            (3, "bolt_", "Bolt", "", 1),
            (4, "bolt_chai", "Bolt", "chai", 1),
            (5, "bolt_tea", "Bolt", "tea", 1),
        ],
    )


def test_record_ids_are_consistent_across_tables(built):
    store, _ = built
    barcodes = dict(
        collect_rows(store.read(tables.BARCODES).select("record_id", "barcode"))
    )
    assert sorted(barcodes) == list(range(1, 12))
    for table in (
        tables.PRODUCT_BARCODES,
        tables.PRODUCT_INGREDIENTS,
        tables.INGREDIENT_MATCHES,
    ):
        assert (
            set(collect_rows(store.read(table).select("record_id", "barcode")))
            <= barcodes.items()
        )


def test_downstream_phases_report_missing_tables(store):
    with pytest.raises(MissingTableError, match=tables.RAW_RECIPES):
        run_transform(store)
    with pytest.raises(MissingTableError, match=tables.INGREDIENT_MATCHES):
        run_analysis(store)


def test_rebuild_aborts_and_reports_failed_phase(spark, store, inputs, tmp_path):
    with pytest.raises(PhaseError, match="extract") as exc_info:
        rebuild_catalog(spark, inputs[0], str(tmp_path / "absent.csv"), store.root)
    assert isinstance(exc_info.value.__cause__, InputError)
    assert not Path(store.root).exists()


def test_malformed_record_leaves_raw_layer_unchanged(store, inputs, tmp_path):
    row_counts = collect_rows(run_extract(store, *inputs))
    (tmp_path / "bad.csv").write_text("id,name,url,ingredients\n1,too few\n")
    with pytest.raises(InputError, match="cannot be read as recipe CSV"):
        run_extract(store, inputs[0], str(tmp_path / "bad.csv"))
    assert_same_rows(load_audit(store), row_counts)


def test_empty_name_rate_counts_rows_that_bypassed_staging(spark):
    df = create_dataframe(
        spark, [([],), (["a"],), (["b"],), (None,)], "product_name array<string>"
    )
    assert collect_rows(compute_empty_name_rate(df)) == [(1, 25.0)]


def test_cli_runs_phases_individually(store, inputs, capsys):
    assert main(["analyze", "--store", store.root]) == 1
    assert "missing or incomplete" in capsys.readouterr().err
    assert (
        main(
            [
                "extract",
                "--products",
                inputs[0],
                "--recipes",
                inputs[1],
                "--store",
                store.root,
            ]
        )
        == 0
    )
    assert main(["transform", "--store", store.root]) == 0
    assert main(["analyze", "--store", store.root]) == 0
    stdout = capsys.readouterr().out
    assert all(
        name in stdout for name in [*EXPECTED_ROW_COUNTS, *EXPECTED_REPORTS, "18.18"]
    )


def test_cli_ingest_is_idempotent(store, inputs):
    for _ in range(2):
        assert main(["ingest", "--deliveries", inputs[1], "--store", store.root]) == 0
    ingested_df = AppendTable(store, tables.DELIVERED_RECIPES).read()
    assert_same_rows(
        ingested_df.select("id", "ingredients"), enumerate(INGREDIENT_TEXTS, 1)
    )


def test_cli_lists_queries_and_writes_result(spark, inputs, tmp_path, capsys):
    assert main(["list"]) == 0
    assert capsys.readouterr().out.count("\n  ") == len(get_all_queries())
    output = str(tmp_path / "result")
    assert (
        main(
            [
                "run",
                "top_ingredients",
                "--data",
                str(Path(inputs[0]).parent),
                "--output",
                output,
            ]
        )
        == 0
    )
    assert_same_rows(spark.read.parquet(output), EXPECTED_REPORTS["top_ingredients"])


def test_cli_runs_sql_and_writes_full_reports(spark, store, inputs, tmp_path, capsys):
    statement = (
        "SELECT max(logical_product_id) * 111 FROM analytical_layer.logical_products"
    )
    assert main(["sql", statement, "--store", store.root]) == 1
    path_args = ["--products", inputs[0], "--recipes", inputs[1], "--store", store.root]
    assert main(["rebuild", *path_args, "--infer-types"]) == 0
    assert main(["sql", statement, "--store", store.root]) == 0
    assert "|555" in capsys.readouterr().out
    assert (
        main(["analyze", "--store", store.root, "--output", str(tmp_path / "reports")])
        == 0
    )
    for name, expected_rows in EXPECTED_REPORTS.items():
        assert_same_rows(
            spark.read.parquet(str(tmp_path / "reports" / name)), expected_rows
        )
    assert (
        main(["compare", inputs[0], inputs[0], "--output", str(tmp_path / "changes")])
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "changes")).isEmpty()
