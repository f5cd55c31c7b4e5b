"""Jobs of the assignments load, one per table it produces.

Each job takes the session and the folder holding the landing tables and
returns a DataFrame. Jobs that must leave tables behind write them under a
fresh run folder of the shared work folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators import audit
from starforge.operators.mart import DIMENSION_KEYS, Mart, prune_all, publish_fact
from starforge.plans import load
from starforge.plans.assignments import DWH, INTEGRATION, LANDING, warehouse
from starforge.session import new_run_dir
from starforge.sources.landing import SOURCE_A, SOURCE_B
from starforge.sources.tables import write_table

LAYERS = (LANDING, INTEGRATION, DWH)


def error_rows_collab(spark: SparkSession, root: str) -> DataFrame:
    """Error table of feed A: each landing row once per data-quality rule it breaks."""
    return warehouse(spark, root, lazy=True).errors_a


def error_rows_conferred(spark: SparkSession, root: str) -> DataFrame:
    """Error table of feed B: each landing row once per data-quality rule it breaks."""
    return warehouse(spark, root, lazy=True).errors_b


def landing_audit(spark: SparkSession, root: str) -> DataFrame:
    """Write both error tables and count violations per source and error code."""
    wh = warehouse(spark, root, lazy=True)
    run = new_run_dir(spark, "landing_audit")
    written_a = write_table(wh.errors_a, f"{run}/errors_collab")
    written_b = write_table(wh.errors_b, f"{run}/errors_conferred")
    counts = [w.groupBy("error_code").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(src).alias("source_system"), "error_code", "rows")
        for w, src in ((written_a, SOURCE_A), (written_b, SOURCE_B))]
    return counts[0].unionByName(counts[1])


def staged_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Both feeds conformed to the staging schema (rows with an amount)."""
    return warehouse(spark, root, lazy=True).staged


def dim_act(spark: SparkSession, root: str) -> DataFrame:
    """Act dimension: one member per act number, feed A attributes first, plus the unknown member."""
    return warehouse(spark, root, lazy=True).dims["dim_act"]


def dim_classification(spark: SparkSession, root: str) -> DataFrame:
    """Classification dimension: feed A class codes before recoding, with their greatest description."""
    return warehouse(spark, root, lazy=True).dims["dim_classification"]


def dim_unit(spark: SparkSession, root: str) -> DataFrame:
    """Unit dimension: title-cased unit names of feed A plus those only feed B has."""
    return warehouse(spark, root, lazy=True).dims["dim_unit"]


def dim_contractor(spark: SparkSession, root: str) -> DataFrame:
    """Contractor dimension: feed A contractor names with surviving VAT number and tax code."""
    return warehouse(spark, root, lazy=True).dims["dim_contractor"]


def dim_manager(spark: SparkSession, root: str) -> DataFrame:
    """Manager dimension: cleaned manager names, credited to feed A when any original comes from A."""
    return warehouse(spark, root, lazy=True).dims["dim_manager"]


def dim_start_date(spark: SparkSession, root: str) -> DataFrame:
    """Start-date calendar of observed start dates, with Italian names and quarter labels."""
    return warehouse(spark, root, lazy=True).dims["dim_start_date"]


def dim_end_date(spark: SparkSession, root: str) -> DataFrame:
    """End-date calendar of observed end dates, columns suffixed _end."""
    return warehouse(spark, root, lazy=True).dims["dim_end_date"]


def manager_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Original manager spelling -> cleaned name."""
    return warehouse(spark, root, lazy=True).manager_mapping


def integration_fact_load(spark: SparkSession, root: str) -> DataFrame:
    """The integration fact with the keys of all seven dimensions."""
    return warehouse(spark, root).fact


def publish_mart(spark: SparkSession, root: str) -> Mart:
    """Write the narrow fact and the seven pruned dimensions.

    The staged rows and the dimensions are written first, so that the fact and
    the pruning read stored tables; each table is written once.
    """
    run = new_run_dir(spark, "data_mart")
    wh = warehouse(spark, root, store=f"{run}/integration", stored_steps=("staged", *DIMENSION_KEYS))
    dims = dict(wh.dims.items())
    fact = write_table(publish_fact(wh.fact), f"{run}/mart/fact_assignments")
    return Mart(fact, {name: write_table(df, f"{run}/mart/{name}") for name, df in prune_all(dims, fact).items()})


def data_mart_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish the data mart and return its fact."""
    return publish_mart(spark, root).fact


def reconcile_layers(spark: SparkSession, root: str) -> DataFrame:
    """Total amount per source at landing, integration and mart, as reconciled when the warehouse was published."""
    return load.read_layer_table(spark, load.loaded(spark, root), DWH, "check_amount")


def reconcile_differences(spark: SparkSession, root: str) -> DataFrame:
    """Per landing source: the three totals, their differences and whether they balance."""
    return audit.reconcile_differences(reconcile_layers(spark, root), LAYERS)


def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    """NULL or repeated surrogate keys in the seven mart dimensions (none when correct)."""
    return audit.key_violations(load.published_mart(spark, load.loaded(spark, root)).dims)


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Mart fact key values without a member in their mart dimension (none when correct)."""
    mart = load.published_mart(spark, load.loaded(spark, root))
    return audit.orphans(mart.fact, mart.dims).drop("table_name")
