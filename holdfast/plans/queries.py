"""Run the batch jobs on a folder of Parquet tables, writing to a session-scoped scratch folder.

To persist the outputs, call the jobs with your own output locations or use the CLI.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from holdfast.features.table import FEATURE_SOURCES, materialized_features
from holdfast.models.dataset import prepare_model_data
from holdfast.models.model import ChurnModel
from holdfast.models.training import fit_forest
from holdfast.plans import open_accounts
from holdfast.plans.campaign import offer_uplift, run_campaign, get_trial_members
from holdfast.plans.checks import build_checks_table
from holdfast.plans.dashboard import export_dashboard_extract
from holdfast.sources.namespaces import Catalog, Folder, load_tables, open_namespace
from holdfast.sources.scratch import materialize, create_scratch_folder

SPEND_AND_TICKETS_SCRIPT = r"""
    CREATE VIEW spend AS
    SELECT customer_id, sum(total_spend) AS spend FROM monthly_activity GROUP BY customer_id;

    -- A reason is a code if it is short and plain; anything else is a note that somebody pasted in.
    CREATE VIEW contacts AS
    SELECT customer_id, count(*) AS tickets, count_if(reason RLIKE r'\A[a-z_]{1,32}\z') AS coded
    FROM support_tickets GROUP BY customer_id;

    SELECT card_type, churn_labels.is_churned, count(*) AS customers, sum(spend) AS lifetime_spend,
        coalesce(sum(tickets), 0) AS tickets, coalesce(sum(tickets - coded), 0) AS uncoded_tickets
    FROM customers
    JOIN churn_labels USING (customer_id)
    LEFT JOIN spend USING (customer_id)
    LEFT JOIN contacts USING (customer_id)
    GROUP BY card_type, churn_labels.is_churned;
"""


def dashboard_extract_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dashboard extract to CSV, then read it back and return it."""
    return export_dashboard_extract(
        open_namespace(spark, data_dir), create_scratch_folder(spark, "dashboard")
    )


def sql_script_job(
    spark: SparkSession, data_dir: str, script: str = SPEND_AND_TICKETS_SCRIPT
) -> DataFrame:
    """Run a SQL script with unqualified table names. The default totals spend and tickets by card type and label."""
    return open_namespace(spark, data_dir).sql(script)


def retention_offer_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare churn between the offered and control groups, by pre-offer risk tier."""
    activity, customers, labels, offers = load_tables(
        spark, data_dir, *FEATURE_SOURCES, "retention_offers"
    )
    model = _train_forest(materialized_features(activity, customers, labels))
    return offer_uplift(get_trial_members(offers, labels), activity, customers, model)


def _train_forest(features: DataFrame) -> ChurnModel:
    model_data = prepare_model_data(features)
    return fit_forest(
        model_data.train, model_data.encoding, counts=model_data.train_counts
    )
