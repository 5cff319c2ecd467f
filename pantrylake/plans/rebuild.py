"""End-to-end rebuild, from the two input files to the reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pantrylake import tables
from pantrylake.errors import PhaseError
from pantrylake.operators.joins import union_by_name
from pantrylake.plans.analysis import report_metrics, report_lines
from pantrylake.plans.extract import run_extract
from pantrylake.plans.transform import run_transform
from pantrylake.sources.store import Store


def rebuild_catalog(
    spark: SparkSession,
    products_path: str,
    recipes_path: str,
    store_root: str | None = None,
    infer_types: bool = False,
) -> DataFrame:
    """Run extract, transform and analysis in order and return their metrics as (phase, metric, row_count).

    Reports are stored alongside the three layers. A failed phase aborts the run with a `PhaseError`.
    """
    store = Store(spark, store_root)
    phases = {
        "extract": lambda: run_extract(store, products_path, recipes_path, infer_types),
        "transform": lambda: run_transform(store),
        "analysis": lambda: report_metrics(
            store.publish(tables.REPORT_LINES, report_lines(store))
        ),
    }
    metrics = []
    for phase, run_phase in phases.items():
        try:
            metrics.append(
                run_phase().select(lit(phase).alias("phase"), "metric", "row_count")
            )
        except Exception as error:
            raise PhaseError(phase, error) from error
    return union_by_name(metrics)
