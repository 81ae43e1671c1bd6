"""Build a retention campaign with a control group from the risk tiers, and measure the uplift of offers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.analysis.churn import filter_known_outcomes
from holdfast.features.table import customer_features, open_accounts
from holdfast.functions.arithmetic import quotient
from holdfast.functions.dates import month_start, utc_date
from holdfast.functions.risk import TIERS, risk_tier
from holdfast.models.model import ChurnModel
from holdfast.operators.joins import join_dimension
from holdfast.operators.ranking import first_n_per_key, with_row_number
from holdfast.operators.summaries import build_fixed_report
from holdfast.settings import DEFAULTS, Settings
from holdfast.sources.namespaces import Folder
from holdfast.sources.scratch import materialize

CAMPAIGN_TABLE = "retention_campaign"
CONTACT_LIST = "campaign_contacts"
UNSCORED = "UNSCORED"
CONTROL_EVERY = 5


def assign_campaign_groups(
    tiered_accounts: DataFrame, offers: DataFrame, control_every: int = CONTROL_EVERY
) -> DataFrame:
    """Add an ``assignment`` (contact, control or none) to rows of ``customer_id``, ``card_type`` and ``risk_tier``.

    Candidates are high- or medium-risk customers, excluding those in earlier campaigns to avoid contaminating those
    trials. Assignment is stratified by tier and card type to keep the groups comparable: each stratum is ordered by
    a hash of the customer ID, and every ``control_every``-th candidate is held out as a control.
    """
    prior_offer_counts = offers.groupBy("customer_id").agg(
        F.count_distinct("offer_id").alias("earlier_offers")
    )
    accounts = materialize(
        tiered_accounts.join(prior_offer_counts, "customer_id", "left").fillna(
            0, ["earlier_offers"]
        )
    )
    is_candidate = (
        F.col("risk_tier").isin(*TIERS[:2]) & (F.col("earlier_offers") == 0)
    ).eqNullSafe(True)
    sort_key = F.struct(
        F.md5(F.format_string("campaign:%s", "customer_id")).alias("md5"), "customer_id"
    )
    ranked_candidates = with_row_number(
        accounts.filter(is_candidate), ["risk_tier", "card_type"], sort_key, "number"
    )
    assignment = F.when(F.col("number") % control_every == 0, "control").otherwise(
        "contact"
    )
    ineligible_accounts = accounts.filter(~is_candidate).withColumn(
        "assignment", F.lit("none")
    )
    return ineligible_accounts.unionByName(
        ranked_candidates.withColumn("assignment", assignment).drop("number")
    )


def run_campaign(
    features: DataFrame,
    offers: DataFrame,
    model: ChurnModel,
    outputs: Folder,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Overwrite the campaign table for all open accounts and its CSV contact list, and return the campaign table."""
    tiered_accounts = model.score(open_accounts(features)).select(
        "customer_id", "card_type", _risk_tier_column(settings)
    )
    campaign = assign_campaign_groups(tiered_accounts, offers)
    outputs.write(campaign, CAMPAIGN_TABLE)
    saved_campaign = outputs.read(CAMPAIGN_TABLE, campaign.schema)
    contacts = saved_campaign.filter(F.col("assignment") == "contact").select(
        "customer_id", "card_type", "risk_tier"
    )
    Folder(outputs.spark, outputs.location, "csv").write(contacts, CONTACT_LIST)
    return saved_campaign


def get_trial_members(offers: DataFrame, labels: DataFrame) -> DataFrame:
    """Return customers with a known outcome after their first campaign: ``entered_in``, ``is_control``, ``churned``."""
    valid_offers = offers.filter(
        F.isnotnull("offered_at") & F.col("is_control").isin(0, 1)
    )
    first_offers = first_n_per_key(
        valid_offers, ["customer_id"], [F.asc("offered_at"), F.asc("offer_id")], 1
    )
    entry_month = month_start(utc_date("offered_at"))
    open_at_entry = first_offers.join(
        filter_known_outcomes(labels), "customer_id"
    ).filter(F.isnull("left_in") | (F.col("left_in") >= entry_month))
    churned = F.isnotnull("left_in").alias("churned")
    return open_at_entry.select(
        "customer_id", entry_month.alias("entered_in"), "is_control", churned
    )


def offer_uplift(
    members: DataFrame,
    activity: DataFrame,
    customers: DataFrame,
    model: ChurnModel,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute ``uplift_by_tier`` for the output of ``get_trial_members``, tiered on activity before the offer month.

    Later activity may reflect the offer's effect, so using it to assign tiers would bias the comparison.
    """
    members = materialize(members)
    member_activity = join_dimension(
        activity, members.select("customer_id", "entered_in"), "customer_id"
    )
    pre_offer_features = customer_features(
        member_activity.filter(F.col("activity_month") < F.col("entered_in")), customers
    )
    tiers = model.score(pre_offer_features).select(
        "customer_id", _risk_tier_column(settings)
    )
    return uplift_by_tier(
        members.join(tiers, "customer_id", "left").fillna(UNSCORED, ["risk_tier"])
    )


def uplift_by_tier(members: DataFrame) -> DataFrame:
    """Compute uplift per ``risk_tier``: the control group's churn rate minus the offered group's."""

    def build_tier_row(tier: str) -> dict[str, object]:
        row = {"risk_tier": tier}
        for is_control, group in enumerate(("offered", "control")):
            in_group = (F.col("risk_tier") == tier) & (
                F.col("is_control") == is_control
            )
            row[f"{group}_customers"] = F.count_if(in_group)
            row[f"{group}_churned"] = F.count_if(in_group & F.col("churned"))
        return row

    def sum_across_tiers(col_name: str) -> Column:
        return F.sum(col_name).over(Window.partitionBy())

    def churn_rate(group: str, count_fn=F.col) -> Column:
        return quotient(count_fn(f"{group}_churned"), count_fn(f"{group}_customers"))

    def variance(group: str) -> Column:
        return quotient(
            churn_rate(group) * (1 - churn_rate(group)), F.col(f"{group}_customers")
        )

    return build_fixed_report(
        members, map(build_tier_row, (*TIERS, UNSCORED))
    ).withColumns(
        {
            "uplift": churn_rate("control") - churn_rate("offered"),
            "standard_error": F.sqrt(variance("control") + variance("offered")),
            "total_members": sum_across_tiers("offered_customers")
            + sum_across_tiers("control_customers"),
            "overall_uplift": churn_rate("control", sum_across_tiers)
            - churn_rate("offered", sum_across_tiers),
        }
    )


def _risk_tier_column(settings: Settings) -> Column:
    return risk_tier(F.col("churn_probability"), *settings.tier_cut_offs).alias(
        "risk_tier"
    )
