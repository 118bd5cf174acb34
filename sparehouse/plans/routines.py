"""Multi-job pipelines over a single stored warehouse. Each is safe to interrupt and rerun."""

from __future__ import annotations

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparehouse.defaults import AS_OF
from sparehouse.models import churn
from sparehouse.operators import classification, customers, regions, scoring
from sparehouse.operators.rows import union_all
from sparehouse.plans import loading, updates
from sparehouse.schemas import CUSTOMERS, LOCATIONS, SKUS, WAREHOUSE_TABLES, Table
from sparehouse.session import run_concurrently
from sparehouse.sources.merge import update_master_columns
from sparehouse.sources.scratch import eager_checkpoint, stage_to_parquet
from sparehouse.sources.views import quote_identifier
from sparehouse.sources.warehouse import Warehouse

# The columns of each master table that are populated by analytics jobs.
ANALYTICAL_COLUMNS = {
    SKUS: ("abc_class", "xyz_class", "composite_score", "tier_recommendation"),
    CUSTOMERS: ("rfm_segment", "churn_probability"),
    LOCATIONS: ("actual_revenue_ly", "expected_revenue", "penetration_pct"),
}


def live_database_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the warehouse as a database, apply its feeds, and audit the catalog tables via SQL after each stage.

    Publishing is followed by the region repair, SKU upsert, order feed merge and returns booking. Each
    stage builds on the previous stage's output and updates one table.
    """
    data = Warehouse(spark, data_dir)
    target = Warehouse.for_output(spark, output_dir)
    loading.publish(data.read_all(), target, release=uuid4().hex)
    database = target.register(database)
    update_steps = [
        lambda: updates.region_repair(spark, data_dir, target.path),
        lambda: updates.sku_master_upsert(spark, data_dir, target.path),
        lambda: updates.merge_order_events(
            data.order_events, target.sales, target.skus, target
        ),
        lambda: updates.returns_booking(spark, data_dir, target.path),
    ]
    audits = [_audit_catalog_tables(spark, database, stage=1)]
    for stage, apply_update in enumerate(update_steps, start=2):
        apply_update()
        audits.append(_audit_catalog_tables(spark, database, stage))
    return union_all(audits)


def master_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Populate the nine analytical columns of the stored SKU, customer and location masters and return them by ID.

    Tables missing from ``output_dir`` are read from ``data_dir``. The churn model is saved as ``churn_model``.
    """
    output = Warehouse.for_output(spark, output_dir, base=Warehouse(spark, data_dir))
    scorers = {SKUS: _score_skus, CUSTOMERS: _score_customers, LOCATIONS: _score_states}
    column_types = {
        name: table.type_of(name)
        for table, names in ANALYTICAL_COLUMNS.items()
        for name in names
    }

    def update_scores(table: Table) -> DataFrame:
        scores = scorers[table](output, as_of).select(
            table.key, *ANALYTICAL_COLUMNS[table]
        )
        master = update_master_columns(output, table, output.read(table), scores)
        columns = (
            name if name in master.columns else F.lit(None).cast(dtype).alias(name)
            for name, dtype in column_types.items()
        )
        return master.select(
            F.lit(table.name).alias("table_name"),
            F.col(table.key).alias("id"),
            *columns,
        )

    return union_all(run_concurrently(spark, update_scores, scorers).values())


def master_scoring_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Score the master tables, upsert the incoming product file, and rescore so that new SKUs are classified."""
    output_dir = Warehouse.for_output(spark, output_dir).path
    master_scoring(spark, data_dir, output_dir, as_of)
    updates.sku_master_upsert(spark, data_dir, output_dir)
    return master_scoring(spark, data_dir, output_dir, as_of)


def _audit_catalog_tables(spark: SparkSession, database: str, stage: int) -> DataFrame:
    total_exprs = {
        name: f"coalesce(sum({column}), 0)"
        for name, column in loading.CONTROL_COLUMNS.items()
    }
    total_exprs[LOCATIONS.name] = "count(DISTINCT region)"
    queries = (
        f"SELECT {stage} AS stage, '{table.name}' AS table_name, count(*) AS row_count, "
        f"CAST({total_exprs[table.name]} AS decimal(28,2)) AS control_total FROM {quote_identifier(database)}.{table.name}"
        for table in WAREHOUSE_TABLES
    )
    return stage_to_parquet(spark.sql(" UNION ALL ".join(queries)))


def _score_skus(data: Warehouse, as_of: date) -> DataFrame:
    abc = classification.abc_classes(data.sales, data.skus).select(
        "sku_id", "abc_class"
    )
    xyz = classification.xyz_classification(data.sales, data.skus, as_of).select(
        "sku_id", "xyz_class"
    )
    tiers = scoring.sku_composite_tier(data.sales, data.skus, data.snapshots, as_of)
    return tiers.join(abc, "sku_id").join(xyz, "sku_id")


def _score_customers(data: Warehouse, as_of: date) -> DataFrame:
    cutoff = as_of - churn.HORIZON
    features = eager_checkpoint(
        churn.build_customer_features(
            data.sales, data.customers, [*churn.training_dates(cutoff), as_of]
        )
    )
    model = churn.fit_churn(features, cutoff)
    model.save(data.stored("churn_model"))
    segments = customers.rfm_segments(data.sales, data.customers, as_of)
    return segments.join(
        churn.score_churn(features, model, as_of), "customer_id", "left"
    )


def _score_states(data: Warehouse, as_of: date) -> DataFrame:
    return regions.state_penetration_index(data.sales, data.locations, as_of)
