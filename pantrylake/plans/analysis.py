"""Analysis phase of a rebuild: compute nine reports from the stored tables without modifying them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from pantrylake import tables
from pantrylake.catalog import reports
from pantrylake.functions.measures import zero_if_null
from pantrylake.ingredients.matching import top_ingredients, unmatched_ingredients
from pantrylake.operators.joins import union_by_name
from pantrylake.operators.numbering import assign_dense_ids
from pantrylake.plans.transform import require_consistent_build
from pantrylake.sources.store import Store

LINE_COLUMNS = (
    "report",
    "line_no",
    "label",
    "detail",
    "row_count",
    "variants",
    "percentage",
)

# Map each report's columns, by position, to columns of the shared report line schema.
ONE_LINE_REPORTS = {
    "barcode_rows": ("row_count",),
    "duplicate_groups": ("row_count",),
    "missing_brands": ("row_count", "percentage"),
    "quality_errors": ("row_count", "percentage"),
    "empty_names": ("row_count", "percentage"),
}
TOP_LISTS = {
    "top_duplicate_groups": ("label", "detail", "row_count"),
    "nutriscore_variants": ("label", "row_count", "variants"),
    "top_ingredients": ("label", "row_count"),
}
FULL_LISTS = {"unmatched_ingredients": ("label",)}


def run_analysis(
    store: Store, k: int = reports.REPORT_ROW_LIMIT
) -> dict[str, DataFrame]:
    """Return the reports keyed by name, each with its own schema. Top lists are limited to `k` rows."""
    return {name: report.drop("place") for name, report in _reports(store, k).items()}


def report_lines(store: Store, k: int = reports.REPORT_ROW_LIMIT) -> DataFrame:
    """Union the `run_analysis` reports into one DataFrame, numbering each report's rows by its sort keys."""
    results = _reports(store, k)
    lines = {
        **{
            name: results[name].toDF(*cols).withColumn("line_no", lit(1))
            for name, cols in ONE_LINE_REPORTS.items()
        },
        **{
            name: results[name].toDF(*cols, "line_no")
            for name, cols in TOP_LISTS.items()
        },
        **{
            name: assign_dense_ids(results[name].toDF(*cols), "line_no", order=cols)
            for name, cols in FULL_LISTS.items()
        },
    }
    return union_by_name(
        df.withColumn("report", lit(name)) for name, df in lines.items()
    ).select(*LINE_COLUMNS)


def report_metrics(lines: DataFrame) -> DataFrame:
    """Return (metric, row_count) per report: the reported count for one-line reports, or the length of a list."""
    metric_value = when(
        col("report").isin(*ONE_LINE_REPORTS), col("row_count")
    ).otherwise(1)
    list_names = lines.sparkSession.tvf.explode(lit([*TOP_LISTS, *FULL_LISTS])).toDF(
        "metric"
    )
    metrics = union_by_name(
        [
            lines.select(col("report").alias("metric"), metric_value.alias("figure")),
            list_names,
        ]
    )
    return metrics.groupBy("metric").agg(
        zero_if_null(F.sum("figure")).alias("row_count")
    )


def _reports(store: Store, k: int) -> dict[str, DataFrame]:
    require_consistent_build(store)
    barcodes = store.read(tables.BARCODES)
    products = store.read(tables.LOGICAL_PRODUCTS)
    recipe_ingredients = store.read(tables.RECIPE_INGREDIENTS)
    product_ingredients = store.read(tables.PRODUCT_INGREDIENTS)
    # Collect this row once so the four reports derived from it share a single scan.
    rates = store.spark.createDataFrame(
        reports.compute_barcode_rates(barcodes).toArrow()
    )
    return {
        "barcode_rows": rates.select("barcode_rows"),
        "duplicate_groups": reports.count_duplicate_groups(products),
        "missing_brands": rates.select("missing_brands_rows", "missing_percentage"),
        "quality_errors": rates.select(
            "rows_with_quality_errors", "percentage_quality_errors"
        ),
        "empty_names": rates.select(
            "empty_product_name_rows", "empty_product_name_percent"
        ),
        "top_duplicate_groups": reports.top_duplicate_groups(products, k),
        "nutriscore_variants": reports.nutriscore_variants(barcodes, k),
        "top_ingredients": top_ingredients(product_ingredients, k),
        "unmatched_ingredients": unmatched_ingredients(
            recipe_ingredients, product_ingredients
        ),
    }
