"""Input table schemas, as mappings of column name to Spark type."""

from collections.abc import Mapping

Schema = Mapping[str, str]

RAW_PRODUCTS: Schema = {
    "brands": "string",
    "code": "string",
    "data_quality_errors_tags": "array<string>",
    "food_groups_tags": "array<string>",
    "ingredients_original_tags": "array<string>",
    "nutriments": "array<struct<name:string,value:double>>",
    "nutriscore_score": "int",
    "product_name": "array<struct<lang:string,text:string>>",
}

PRODUCTS: Schema = {
    **RAW_PRODUCTS,
    "countries_tags": "array<string>",
    "quantity": "string",
    "last_modified": "timestamp",
}

PRODUCT_EDITS: Schema = {
    "edit_id": "bigint",
    "edit_kind": "string",
    "edited_at": "timestamp",
    "received_at": "timestamp",
    **RAW_PRODUCTS,
}

RECIPES: Schema = {
    "id": "bigint",
    "name": "string",
    "url": "string",
    "ingredients": "string",
}

RECIPE_CSV_LINES: Schema = {
    "file_name": "string",
    "line_no": "int",
    "line_text": "string",
}

STORE_LISTINGS: Schema = {
    "listing_id": "bigint",
    "store": "string",
    "barcode": "string",
    "brand": "string",
    "title": "string",
    "price_cents": "int",
    "seen_at": "timestamp",
}

REVIEWED_PAIRS: Schema = {
    "review_id": "bigint",
    "code_a": "string",
    "code_b": "string",
    "same_product": "boolean",
}

INGREDIENT_TAXONOMY: Schema = {
    "tag": "string",
    "parents": "array<string>",
    "synonyms": "array<string>",
}

INPUT_TABLES: Mapping[str, Schema] = {
    "products": PRODUCTS,
    "product_edits": PRODUCT_EDITS,
    "recipes": RECIPES,
    "community_recipes": RECIPES,
    "recipe_csv_lines": RECIPE_CSV_LINES,
    "store_listings": STORE_LISTINGS,
    "reviewed_pairs": REVIEWED_PAIRS,
    "ingredient_taxonomy": INGREDIENT_TAXONOMY,
}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
