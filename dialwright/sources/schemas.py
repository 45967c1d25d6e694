"""Storage schemas and required columns for the CRM exports.

Dates, and the numeric fields of the prospect export, are strings because they are entered manually.
``src_order`` is a row's position in its export and is used as a tiebreaker.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from dialwright.functions.numbers import MONEY

EXPORT_ORDER = ("src_order",)
ID_COLUMNS = (
    "account_id",
    "parent_account_id",
    "contact_id",
    "activity_id",
    "opportunity_id",
)
DATE_STRING_COLUMNS = (
    "created_date",
    "last_activity_date",
    "activity_date",
    "last_contact",
    "call_date",
)
NUMERIC_STRING_COLUMNS = (
    "total_interactions",
    "company_size",
    "revenue_potential",
    "historical_conversion_rate",
    "calls",
    "emails",
    "meetings",
)
# Optional partition column for a stored sales log: the date part of call_date.
CALL_DAY = "call_day"


@dataclass(frozen=True)
class ExportSchema:
    """The schema of one export type. Extra columns in the files are passed through."""

    name: str
    columns: Mapping[str, str]
    required: tuple[str, ...] = ()
    aliases: Mapping[str, str] = field(default_factory=dict)
    dated_by: str | None = None

    @property
    def schema(self) -> str:
        """The declared columns as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


ACCOUNTS = ExportSchema(
    "accounts",
    {
        "src_order": "bigint",
        "account_id": "bigint",
        "account_name": "string",
        "territory": "string",
        "created_date": "string",
        "last_activity_date": "string",
        "company_size": "double",
        "revenue_potential": "double",
        "historical_conversion_rate": "double",
        "rep_name": "string",
        "campaign_type": "string",
        "industry": "string",
        "parent_account_id": "bigint",
        "notes": "string",
    },
    required=("account_id", "account_name", "territory"),
)

CONTACTS = ExportSchema(
    "contacts",
    {
        "src_order": "bigint",
        "contact_id": "bigint",
        "account_id": "bigint",
        "full_name": "string",
        "phone": "string",
        "email": "string",
    },
    required=("contact_id", "account_id", "full_name"),
)

ACTIVITIES = ExportSchema(
    "activities",
    {
        "activity_id": "bigint",
        "account_id": "bigint",
        "activity_type": "string",
        "activity_date": "string",
        "subject": "string",
        "loaded_at": "timestamp_ntz",
    },
    required=("activity_id", "account_id", "activity_type", "activity_date"),
    dated_by="activity_date",
)

PROSPECTS = ExportSchema(
    "prospects",
    {
        "src_order": "bigint",
        "prospect_name": "string",
        "rep_name": "string",
        "territory": "string",
        "campaign_type": "string",
        "last_contact": "string",
        "total_interactions": "string",
        "company_size": "string",
        "revenue_potential": "string",
        "historical_conversion_rate": "string",
        "phone": "string",
        "email": "string",
    },
    required=(
        "prospect_name",
        "rep_name",
        "territory",
        "campaign_type",
        "last_contact",
    ),
)

# Lead ranking accepts prospects, an account master, or any list with a subset of these columns.
LEADS = ExportSchema(
    "leads",
    {
        **PROSPECTS.columns,
        "account_name": "string",
        "calls": "string",
        "emails": "string",
        "meetings": "string",
    },
)

PROSPECT_FILES = ExportSchema(
    "prospect_files",
    {"file_id": "bigint", "file_name": "string", "csv_text": "string"},
    required=("file_id", "file_name", "csv_text"),
)

SALES_LOG = ExportSchema(
    "sales_log",
    {
        "src_order": "bigint",
        "call_date": "string",
        "rep_name": "string",
        "territory": "string",
        "campaign_type": "string",
        "outcome": "string",
        "revenue_type": "string",
        "revenue": MONEY,
        "account_id": "bigint",
        "call_script": "string",
        "loaded_at": "timestamp_ntz",
    },
    required=("call_date", "rep_name"),
    aliases={"date": "call_date"},
    dated_by="call_date",
)

OPPORTUNITIES = ExportSchema(
    "opportunities",
    {
        "src_order": "bigint",
        "opportunity_id": "bigint",
        "account_id": "bigint",
        "rep_name": "string",
        "territory": "string",
        "stage": "string",
        "probability": "int",
        "amount": MONEY,
        "close_date": "date",
        "modified_at": "timestamp_ntz",
    },
    required=("opportunity_id", "stage", "modified_at"),
)

ACCOUNT_UPDATES = ExportSchema(
    "account_updates",
    {
        "update_id": "bigint",
        "account_id": "bigint",
        "changed_at": "timestamp_ntz",
        "is_deleted": "boolean",
        "account_name": "string",
        "territory": "string",
        "rep_name": "string",
        "company_size": "double",
        "revenue_potential": "double",
    },
    required=("update_id", "account_id", "changed_at", "is_deleted"),
)

REP_ROSTER = ExportSchema(
    "rep_roster",
    {"src_order": "bigint", "territory": "string", "rep_name": "string"},
    required=("territory", "rep_name"),
)

OUTREACH_TRIALS = ExportSchema(
    "outreach_trials",
    {
        "trial_id": "bigint",
        "account_id": "bigint",
        "assigned_at": "timestamp_ntz",
        "step": "string",
        "converted": "boolean",
    },
    required=("trial_id", "account_id", "assigned_at", "step", "converted"),
)

COMP_PLANS = ExportSchema(
    "comp_plans",
    {"plan_name": "string", "plan_json": "string"},
    required=("plan_name", "plan_json"),
)

SHEET_CONFIGS = ExportSchema(
    "sheet_configs",
    {"config_name": "string", "config_json": "string"},
    required=("config_name", "config_json"),
)
