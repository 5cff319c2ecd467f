"""Tests that check queries against small hand-computed examples, independently of the reference SQL."""

from pantrylake import schemas
from pantrylake.catalog import queries as catalog
from pantrylake.plans.dump_changes import find_changed_codes
from tests.support import assert_same_rows, create_dataframe, write_dataset


def record(
    code: str, brand: str | None, name: str, ingredients: str = "", **columns: object
) -> dict:
    columns["ingredients_original_tags"] = [f"en:{tag}" for tag in ingredients.split()]
    return {"code": code, "brands": brand, "product_name": [("main", name)], **columns}


def test_cube_counts_each_row_once_per_cell(spark, tmp_path):
    products = [
        record(
            "1",
            "Acme",
            "Tea",
            food_groups_tags=["g"],
            countries_tags=["x", "y", "x"],
            nutriscore_score=2,
        ),
        record(
            "2",
            "acme",
            "tea",
            food_groups_tags=["g", None],
            countries_tags=["x"],
            nutriscore_score=5,
        ),
        record("3", None, "Tea", food_groups_tags=[], countries_tags=["y"]),
    ]
    expected = [
        ("both", "g", "x", 2, 1, 0, 3.5),
        ("both", "g", "y", 1, 1, 0, 2.0),
        ("both", None, "y", 1, 0, 1, None),
        ("food_group", "g", None, 2, 1, 0, 3.5),
        ("food_group", None, None, 1, 0, 1, None),
        ("country", None, "x", 2, 1, 0, 3.5),
        ("country", None, "y", 2, 1, 1, 2.0),
        ("all", None, None, 3, 1, 1, 3.5),
    ]
    assert_same_rows(
        catalog.food_group_country_cube(
            spark, write_dataset(tmp_path, products=products)
        ),
        expected,
    )


def test_dump_diff_detects_duplicate_array_order_and_null_changes_but_treats_nans_as_equal(
    spark,
):
    def make_dump(*records: tuple):
        rows = [
            (None, code, None, food_groups, None, [("fat", float("nan"))], None, None)
            for code, food_groups in records
        ]
        return create_dataframe(spark, rows, schemas.to_ddl(schemas.RAW_PRODUCTS))

    old_df = make_dump(
        ("same", ["a"]),
        ("twice", None),
        ("order", ["a", None]),
        (None, None),
        ("gone", []),
    )
    new_df = make_dump(
        ("same", ["a"]),
        ("twice", None),
        ("twice", None),
        ("order", [None, "a"]),
        (None, []),
        ("new", []),
    )
    expected = [
        (code, "changed", 1, 1, ["food_groups_tags"]) for code in ("order", None)
    ]
    expected += [
        ("twice", "changed", 1, 2, []),
        ("gone", "removed", 1, 0, None),
        ("new", "added", 0, 1, None),
    ]
    assert_same_rows(find_changed_codes(old_df, new_df), expected)
