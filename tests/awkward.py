"""Small, low-cardinality CRM tables with many ties, duplicates and boundary values.

All names, phone numbers, emails and corrupted values here are synthetic test data.
"""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from dialwright.sources import schemas
from dialwright.sources.schemas import ExportSchema

REPS = ["Auto Dialer"] * 4 + [
    "Ana",
    "ana",
    "Zoë 😀",
    "ﬁ名",
    "A rep with a long name",
    "",
    None,
]
TERRITORIES = [
    "East",
    "East",
    "East",
    "West",
    "Fjärd, Upper",
    "east ",
    "(none)",
    "(all)",
    None,
]
CAMPAIGNS = [
    "Subscription Winback",
    "Expired with Payment",
    "Acquisition Winback",
    "50% 😀",
    None,
]
OUTCOMES = [
    "Converted",
    "Converted",
    "Qualified",
    "Qualified",
    "Connected",
    "converted",
    None,
]
STAGES = [
    "Prospecting",
    "Qualification",
    "Proposal",
    "Negotiation",
    "Closed Won",
    "Closed Lost",
]
NAMES = [
    "Harbor Glazing Company Ltd",
    "HARBOR  GLAZING COMPANY, LTD.",
    "The Harbor Glazing Company Ltd",
    'Café "Olé" 東京',
    " two\r\nlines\\ ",
    "a!",
    "",
    None,
]
MONEY = [
    *map(Decimal, ["0", "0.10", "2.50", "19999.99", "30000", "-25000", "1234567.89"]),
    None,
]
DOUBLES = [
    0.0,
    0.5,
    1.0,
    45.0,
    99.9,
    100.0,
    1000.0,
    5000.75,
    1e5,
    -3.5,
    math.nan,
    -math.inf,
    None,
]
NUMBER_TEXTS = [
    *[
        "0",
        "0.35",
        ".5",
        "7.",
        " 12 ",
        "-3",
        "+40",
        "950",
        "5000",
        "5000.9",
        "1.20E+05",
    ],
    *[
        "1,200",
        "45%",
        "NaN",
        "Infinity",
        "1e999",
        "0x10",
        "5d",
        "\t5",
        "5\n",
        "٣",
        "",
        None,
    ],
]
BAD_DATES = [
    *[
        "2026-02-30",
        "2025-02-29",
        "2026-03-18 24:00:00",
        "2026-03-18 10:00",
        "2026-3-8",
        "TBD",
    ],
    *["2026-03-18 ", "2026-03-18\n", "2026-03-18T10:00:00Z", "0000-01-01", "", None],
    *["03/04/2026", "29.02.2024", "02/30/2026", "3/4/2026", "04.03.2026 "],
]

# Month boundaries, the end of the log, and the hour that daylight saving skips in New York.
_ANCHOR_DATES = [
    datetime(2025, 10, 1),
    datetime(2026, 1, 1),
    datetime(2026, 2, 1),
    datetime(2026, 3, 1),
    datetime(2026, 3, 8, 2, 30),
    datetime(2026, 3, 18, 18),
]
_OFFSET_SECONDS = [0, 0, -1, 1, 1800, 3601, -86400, -3 * 86400, 3 * 86400, -30 * 86400]

_RULE = '"retention_weight": 0.7, "acquisition_weight": 0.3, "base_rate": 0.05'
PLANS = {
    "current": f"""{{"territories": {{
        "East": {{{_RULE}, "retention_goal": 30000, "acquisition_goal": 0}},
        "Fj\\u00e4rd, Upper": {{{_RULE}, "retention_goal": null}},
        "West": null, "Unused": {{}}}}}}""",
    "proposed": f'{{"territories": {{"West": {{"base_rate": 1}}, "West": {{{_RULE}}}}}}}',
    "odd": """{"territories": {"A": {"base_rate": "0.5", "retention_goal": 1e3, "extra": [1]},
        "B": 5, "C": {"base_rate": true}, "D": {}, "D": null}}""",
    "flat": "{}",
    "cut off": '{"territories": {"East": {"base_rate": 1}',
    "trailing": '{"territories": {"East": {"base_rate": 1}}} and more',
}
SETTINGS = {
    "standard": '{"territories": {"East": {"capacity": 4}, "West": {}, "(all)": {"capacity": 0}}}',
    "tight": '{"default_capacity": 2, "weight_ltv": 1, "tier_1_threshold": 3, "unknown": 1}',
    "high_value": '{"weight_ltv": 0.7, "default_capacity": 3.0}',
    "roomy": '{"default_capacity": 5000}',
    "uncapped": '{"default_capacity": null, "weight_fit": 0}',
}


def generate_tables(seed: int = 0) -> list[tuple[ExportSchema, list[dict]]]:
    """Generate rows for every export schema."""
    generator = _RandomDataGenerator(seed)
    updates = [generator.update(update_id) for update_id in range(150)]
    activities = generator.many(generator.activity, 500)
    redelivered = [{**row, "loaded_at": generator.time()} for row in activities[:60]]
    return [
        (schemas.ACCOUNTS, generator.many(generator.account, 70)),
        (schemas.CONTACTS, generator.many(generator.contact, 160)),
        (schemas.ACTIVITIES, activities + redelivered),
        (schemas.PROSPECTS, generator.many(generator.prospect, 250)),
        (schemas.PROSPECT_FILES, [generator.upload(file_id) for file_id in range(120)]),
        (schemas.SALES_LOG, generator.many(generator.call, 1200)),
        (schemas.OPPORTUNITIES, generator.many(generator.deal_state, 400)),
        (schemas.ACCOUNT_UPDATES, updates + updates[:20]),
        (schemas.REP_ROSTER, generator.many(generator.labels, 20)),
        (
            schemas.OUTREACH_TRIALS,
            [generator.trial(trial_id) for trial_id in range(200)] * 2,
        ),
        (
            schemas.COMP_PLANS,
            [dict(plan_name=k, plan_json=v) for k, v in PLANS.items()],
        ),
        (
            schemas.SHEET_CONFIGS,
            [dict(config_name=k, config_json=v) for k, v in SETTINGS.items()],
        ),
    ]


class _RandomDataGenerator(random.Random):
    def many(self, row_factory, count: int) -> list[dict]:
        """Generate ``count`` rows plus 10% duplicates, with random non-contiguous ``src_order``."""
        rows = [row_factory() for _ in range(count)]
        rows += rows[: count // 10]
        src_orders = self.sample(range(10 * len(rows)), len(rows))
        return [
            {**row, "src_order": src_order}
            for row, src_order in zip(rows, src_orders, strict=True)
        ]

    def time(self) -> datetime:
        return self.choice(_ANCHOR_DATES) + timedelta(
            seconds=self.choice(_OFFSET_SECONDS)
        )

    def date_text(self, timestamp: datetime | None = None) -> str | None:
        if self.random() < 0.12:
            return self.choice(BAD_DATES)
        date_format = self.choice(
            ["%Y-%m-%d", "%Y-%m-%dT%H:%M:%S", *["%Y-%m-%d %H:%M:%S"] * 3]
        )
        return (timestamp or self.time()).strftime(date_format)

    def account_id(self, hot_key_fraction: float = 0.3) -> int | None:
        return (
            1
            if self.random() < hot_key_fraction
            else self.choice([None, None, *range(45)])
        )

    def labels(self) -> dict:
        return {
            "rep_name": self.choice(REPS),
            "territory": self.choice(TERRITORIES),
            "campaign_type": self.choice(CAMPAIGNS),
        }

    def account(self) -> dict:
        return {
            **self.labels(),
            "account_id": self.account_id(0.1),
            "account_name": self.choice(NAMES),
            "created_date": self.date_text(),
            "last_activity_date": self.date_text(),
            "company_size": self.choice(DOUBLES),
            "revenue_potential": self.choice(DOUBLES),
            "historical_conversion_rate": self.choice(DOUBLES),
            "industry": self.choice(["Glazing", "glazing", "Paving", None]),
            "parent_account_id": self.account_id(),
            "notes": self.choice(NAMES),
        }

    def contact(self) -> dict:
        number = self.randrange(150)
        return {
            "contact_id": self.choice([None] * 5 + list(range(150))),
            "account_id": self.account_id(0.05),
            "full_name": self.choice(REPS),
            "phone": self.choice(
                [f"555-{number:04}", f"(555) {number:04}", "555-01", None, None]
            ),
            "email": self.choice(
                [f" P{number}@x.example", "no@x.example", "NO@x.example", "-"]
            ),
        }

    def activity(self) -> dict:
        return {
            "activity_id": self.choice([None] * 20 + list(range(300))),
            "account_id": self.account_id(),
            "activity_type": self.choice(
                ["Call", "Email", "Meeting", "Note", "call", None]
            ),
            "activity_date": self.date_text(),
            "subject": self.choice(NAMES),
            "loaded_at": self.time(),
        }

    def prospect(self) -> dict:
        numeric_cols = "total_interactions company_size revenue_potential historical_conversion_rate"
        return {
            **self.labels(),
            **{name: self.choice(NUMBER_TEXTS) for name in numeric_cols.split()},
            "prospect_name": self.choice(NAMES),
            "last_contact": self.date_text(),
            "phone": self.choice(["555-0100", "NA", None]),
            "email": self.choice(["p@x.example", None]),
        }

    def call(self) -> dict:
        call_time = self.time()
        return {
            **self.labels(),
            "call_date": self.date_text(call_time),
            "outcome": self.choice(OUTCOMES),
            "revenue_type": self.choice(
                ["Retention", "Acquisition"] * 2 + ["Add-on", None]
            ),
            "revenue": self.choice(MONEY),
            "account_id": self.account_id(),
            "call_script": self.choice(["control", "value_first", "Control", None]),
            "loaded_at": call_time
            + timedelta(seconds=self.choice([-60, 0, 1, 86400, 86401, 4e6])),
        }

    def deal_state(self) -> dict:
        return {
            **self.labels(),
            "opportunity_id": self.choice([1] * 30 + list(range(70))),
            "account_id": self.account_id(),
            "stage": self.choice([*STAGES, "Closed Won", "closed won", None]),
            "probability": self.choice([0, 35, 100, 101, -5, None]),
            "amount": self.choice(MONEY),
            "close_date": self.choice([self.time().date(), date(2026, 3, 31), None]),
            "modified_at": self.time(),
        }

    def update(self, update_id: int) -> dict:
        return {
            **self.account(),
            "update_id": update_id,
            "account_id": self.account_id() or 99,
            "changed_at": self.time(),
            "is_deleted": self.random() < 0.2,
        }

    def trial(self, trial_id: int) -> dict:
        return {
            "trial_id": trial_id,
            "account_id": self.account_id(),
            "assigned_at": self.time(),
            "step": self.choice(
                ["Wait", "Call", "Email", "Meeting", "call ", "Fax", None]
            ),
            "converted": self.choice([True, False, False, None]),
        }

    def upload(self, file_id: int) -> dict:
        """Generate a CSV upload with shuffled columns; some are deliberately partial or corrupt."""
        columns = [name for name in schemas.LEADS.columns if name != "src_order"] + [
            "rep_name"
        ]
        header = [
            name for name in self.sample(columns, len(columns)) if self.random() < 0.9
        ]
        lines = [",".join(self.field(name.title()) for name in header)]
        for _ in range(self.randrange(6)):
            row = {
                **self.prospect(),
                "account_name": "Acme",
                "calls": self.choice(NUMBER_TEXTS),
            }
            num_fields = len(header) + self.choice([0] * 30 + [-4, -1, 1])
            lines.append(
                ",".join(
                    self.field(row.get(name)) for name in [*header, ""][:num_fields]
                )
            )
        line_ending = self.choice(["\n", "\r\n", "\n\r\n"])
        text = (
            self.choice(["", "\ufeff", "\n"])
            + line_ending.join(lines)
            + self.choice(["", line_ending])
        )
        offset = self.randrange(len(text))
        corrupt_variants = [
            text[:offset],
            text[:offset] + '"' + text[offset:],
            "",
            "\ufeff\r\n",
        ]
        text = self.choice([text] * 10 + corrupt_variants)
        return {"file_id": file_id, "file_name": f"{file_id}.csv", "csv_text": text}

    def field(self, value: str | None) -> str:
        text = self.choice(["", "NULL", "#N/A"]) if value is None else value
        if self.random() < 0.2 or any(delimiter in text for delimiter in ",\n"):
            return '"' + text.replace('"', '""') + '"'
        return text
