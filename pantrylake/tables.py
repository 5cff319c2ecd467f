"""Names of the tables in the store."""

RAW_PRODUCTS = "raw_layer.products"
RAW_RECIPES = "raw_layer.recipes"
PRODUCT_VERSIONS = "raw_layer.product_versions"
CURRENT_PRODUCTS = "raw_layer.current_products"
CURRENT_RECIPES = "raw_layer.current_recipes"
DELIVERED_RECIPES = "raw_layer.delivered_recipes"
DELIVERED_FILES = "raw_layer.delivered_recipe_files"
PRODUCTS_BY_COUNTRY = "raw_layer.products_by_country"

BARCODES = "staging_layer.barcodes"
RECIPE_INGREDIENTS = "staging_layer.recipe_ingredients"
PRODUCT_INGREDIENTS = "staging_layer.product_ingredient_mapping"
COMMUNITY_INGREDIENTS = "staging_layer.community_recipe_ingredients"
CURRENT_RECIPE_INGREDIENTS = "staging_layer.current_recipe_ingredients"
STAGED_EDITS = "staging_layer.edits"
EDITED_BARCODE_KEYS = "staging_layer.edited_barcode_keys"
EDITED_PRODUCT_MEMBERS = "staging_layer.edited_product_members"
KNOWN_BARCODES = "staging_layer.known_barcode_numbers"
DAILY_INGREDIENTS = "staging_layer.daily_ingredient_counts"
BARCODE_EVENTS = "staging_layer.unknown_barcode_events"

LOGICAL_PRODUCTS = "analytical_layer.logical_products"
PRODUCT_BARCODES = "analytical_layer.product_barcode_mapping"
INGREDIENT_MATCHES = "analytical_layer.ingredient_tag_match"
CURRENT_LOGICAL_PRODUCTS = "analytical_layer.current_logical_products"
GOLDEN_RECORDS = "analytical_layer.golden_product_records"
COUNTRY_CUBE = "analytical_layer.food_group_country_cube"
NUTRIENT_FACTS = "analytical_layer.nutrient_facts"
IDENTITY_HISTORY = "analytical_layer.barcode_identity_history"
EDITED_PRODUCTS = "analytical_layer.edited_logical_products"
DAILY_QUALITY = "analytical_layer.daily_edit_quality"
EDIT_RECIPE_MATCHES = "analytical_layer.edit_recipe_matches"
TRENDING_INGREDIENTS = "analytical_layer.trending_ingredients"
UNKNOWN_BARCODES = "analytical_layer.unknown_barcodes"

REPORT_LINES = "reports.catalog_report_lines"

DROPPED_PRODUCTS = "quarantine.dropped_products"
BAD_DELIVERED_LINES = "quarantine.delivered_recipe_lines"
BAD_MERGED_LINES = "quarantine.merged_recipe_lines"
LATE_EDITS = "quarantine.late_edits"
