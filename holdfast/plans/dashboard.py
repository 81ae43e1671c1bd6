"""Build the denormalized extract for dashboard tools, with one row per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame

from holdfast.analysis.rfm import SCORES, rfm_scores
from holdfast.analysis.segments import risk_segments
from holdfast.analysis.tickets import ticket_summary
from holdfast.sources.namespaces import Folder, Namespace

EXTRACT_NAME = "dashboard_extract"


def dashboard_extract(
    customers: DataFrame, activity: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Left join customers to RFM scores, risk segments and ticket summaries. Each side has one row per customer."""
    return (
        customers.select(
            "customer_id", "card_type", "home_state", "signup_date", "is_churned"
        )
        .join(
            rfm_scores(activity).select("customer_id", *SCORES), "customer_id", "left"
        )
        .join(
            risk_segments(activity).select("customer_id", "risk_segment"),
            "customer_id",
            "left",
        )
        .join(ticket_summary(tickets), "customer_id", "left")
        .fillna(0, ["ticket_count"])
    )


def export_dashboard_extract(inputs: Namespace, export_dir: str) -> DataFrame:
    """Overwrite the CSV extract in ``export_dir``, then read it back and return it."""
    extract = dashboard_extract(
        *inputs.load_all(["customers", "monthly_activity", "support_tickets"]).values()
    )
    export_folder = Folder(inputs.spark, export_dir, "csv")
    export_folder.write(extract, EXTRACT_NAME)
    return export_folder.read(EXTRACT_NAME, extract.schema)
