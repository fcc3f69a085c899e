"""Small raw tables with boundary values, dirty data and hot keys.

All names, amounts and responses are synthetic, and the malformed ones are intentional.
"""

import json
import random
from datetime import date, datetime, timedelta

from ledgersieve.sources.pages import API_LABELS

NAN, INFINITY = float("nan"), float("inf")

DUPLICATE_IDS = [None, "0001", "0001", "a1", ""]
HOT_KEY_SPELLINGS = [
    "Hot Works, Inc.",
    "HOT WORKS",
    " hot\tworks  llc\n",
    "Hot Works L.L.C.",
]
EDGE_CASE_NAMES = [
    *(
        None,
        "",
        " ",
        "Inc.",
        " co ",
        ".,",
        "Zinc",
        "X,Inc.",
        "x co. ltd",
        "X Co",
        "Acme-Co",
    ),
    *(
        "Éco",
        "Straße Corp",
        "A_CO",
        "7CO",
        "No\u00a0Break\u00a0Inc",
        "Tab\x0bbed LP",
        "𝔸 Ltd",
    ),
]
EDGE_CASE_DATES = [
    *(
        None,
        "",
        "n/a",
        "2023-9-1",
        "2023-02-30",
        "2024-02-29",
        " 2023-09-01",
        "2023-09-01\n",
    ),
    *(
        "2023-09-01T00:00:00",
        "0000-01-01",
        "1969-12-31",
        "1970-01-01",
        "2023-09-30",
        "2023-10-01",
    ),
]
EDGE_CASE_AMOUNTS = [
    None,
    NAN,
    INFINITY,
    -INFINITY,
    0.0,
    -0.0,
    -5.0,
    0.004,
    0.005,
    1.005,
    1e16,
    9e15,
]
NEAR_DUPLICATE_AMOUNTS = [
    96.04,
    98.0,
    98.02,
    98.04,
    100.0,
    100.0,
    102.0,
    102.01,
    102.04,
    104.04,
    500.0,
]
APPROVAL_LIMIT_AMOUNTS = [
    9499.99,
    9499.995,
    9500.0,
    9999.99,
    9999.995,
    10000.0,
    5000.0,
    2500.0,
    100.0,
    0.01,
]
ENTRY_AMOUNTS = [
    0.99,
    0.995,
    1.0,
    999.995,
    1000.0,
    5000.0,
    5000.01,
    -3000.0,
    12345678.9,
]
EDGE_CASE_BODIES = [
    *(None, "", "<html>down</html>", "[]", "null", '"text"', "{}"),
    '{"results": [{"Award ID": "CUT',
    '{"results": null, "page_metadata": {"hasNext": "true"}}',
    '{"results": {"Award ID": "NOT AN ARRAY"}, "page_metadata": {"hasNext": 1}}',
    '{"results": [], "page_metadata": null} trailing words',
    '{"results": []}, {"results": []}',
    ' \n{"results": [1, null, "x", [], {}], "page_metadata": {"hasNext": true}}\n',
]


class _RandomDataGenerator(random.Random):
    def mostly(self, default, alternatives=(None,), odds=0.1):
        """Return one of ``alternatives`` with probability ``odds``, otherwise ``default``."""
        return self.choice(alternatives) if self.random() < odds else default

    def skewed(self, max_id):
        """Return a skewed ID: 1 for about a third of rows, and sometimes null or out of range."""
        valid_id = self.mostly(self.randint(2, max_id), [1], 0.37)
        return self.mostly(valid_id, [None, max_id + 1, -1])

    def moment(self, days=45):
        """Return a timestamp near the start of 2025, often on a night window boundary."""
        minute_of_day = self.choice(
            [0, 6 * 60 - 1, 6 * 60, 9 * 60, 14 * 60 + 7, 22 * 60 - 1, 22 * 60]
        )
        return datetime(2024, 12, 30) + timedelta(
            days=self.randrange(days), minutes=minute_of_day
        )

    def with_repeats(self, rows):
        """Return ``rows`` shuffled, with 5% duplicated and 25 extra copies of the first row."""
        rows = rows + self.sample(rows, len(rows) // 20) + rows[:1] * 25
        return self.sample(rows, len(rows))

    def award(self):
        """Generate a record with the ten award columns."""
        name = self.mostly(f"Firm {self.randrange(60)} Co", HOT_KEY_SPELLINGS, 0.4)
        start = date(2023, 7, 1) + timedelta(
            days=self.mostly(self.randrange(0, 300, 5), [62], 0.3)
        )
        amount = self.mostly(
            self.choice(NEAR_DUPLICATE_AMOUNTS), [self.randrange(1, 10**6) / 100], 0.3
        )
        return {
            "award_id": self.mostly(f"A{self.randrange(150)}", DUPLICATE_IDS, 0.4),
            "recipient_name": self.mostly(name, EDGE_CASE_NAMES),
            "start_date": self.mostly(str(start), EDGE_CASE_DATES),
            "end_date": self.mostly("2025-01-31", EDGE_CASE_DATES),
            "award_amount": self.mostly(amount, EDGE_CASE_AMOUNTS[:-1]),
            "awarding_agency": self.mostly(
                "Department of Strategic Works", [None, "Other"], 0.2
            ),
            "awarding_sub_agency": self.mostly(
                "North", [None, "South", "north", ""], 0.3
            ),
            "award_type": self.mostly(self.choice("ABCD"), [None, "E", "a"]),
            "funding_agency": self.choice([None, "One", "Two"]),
            "funding_sub_agency": self.choice([None, "One", "Two"]),
        }

    def response(self, known_awards):
        """Generate a raw API response page, sampling some records from ``known_awards``."""
        records = []
        for _ in range(self.randrange(8)):
            record = dict(self.mostly(self.award(), known_awards, 0.2))
            amount = record["award_amount"]
            if amount is not None and not abs(amount) < INFINITY:
                amount = self.choice(["NaN", "12.50", True, {"value": 1}])
            record["award_amount"] = self.mostly(amount, [100, "100", 10**20])
            included_labels = [label for label in API_LABELS if self.random() < 0.97]
            records.append(
                {label: record[API_LABELS[label]] for label in included_labels}
                | {"x": [{}]}
            )
        page = {"results": records, "page_metadata": {"hasNext": self.random() < 0.4}}
        pull_id = self.mostly(self.randrange(2, 30), [1], 0.35)
        return {
            "pull_id": pull_id,
            "page_number": self.mostly(
                self.randint(1, 25 if pull_id == 1 else 2), [0, 70_000], 0.04
            ),
            "fetched_at": datetime(2024, 12, 31) + timedelta(days=self.randrange(3)),
            "status_code": self.mostly(200, [429, 500]),
            "body": self.mostly(
                json.dumps(page, indent=self.choice([None, 1])), EDGE_CASE_BODIES, 0.25
            ),
        }


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every raw table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    num_vendors, num_users = 12, 30
    bronze_awards = [rng.award() for _ in range(700)]
    actions = [
        {
            "action_id": action_id,
            "received_at": datetime(2023, 12, 30) + timedelta(days=rng.randrange(4)),
            "action_date": rng.choice(
                [
                    None,
                    date(2022, 9, 30),
                    date(2022, 10, 1),
                    date(2024, 9, 30),
                    date(2024, 10, 1),
                ]
            ),
            "is_subaward": rng.mostly(False, [None, True], 0.3),
            **rng.award(),
        }
        for action_id in range(300)
    ]
    orders = [
        {
            "vendor_id": rng.skewed(num_vendors),
            "po_date": rng.mostly(rng.moment()),
            "po_amount": rng.mostly(
                rng.choice(APPROVAL_LIMIT_AMOUNTS), EDGE_CASE_AMOUNTS, 0.15
            ),
            "requested_by": rng.skewed(num_users),
            "approved_by": rng.skewed(num_users),
        }
        for _ in range(200)
    ]
    # The blanket order is a hot key, referenced by a third of the receipts and invoices.
    orders[0]["po_amount"] = 90.0

    def sample_po_id_and_amount():
        po_id = rng.skewed(len(orders))
        po_amount = (
            orders[po_id - 1]["po_amount"]
            if po_id in range(1, len(orders) + 1)
            else None
        )
        amount = (po_amount or 50.0) * rng.mostly(1, [1.05, 0.95, 0.999, 3, -2], 0.3)
        return po_id, rng.mostly(
            amount + rng.mostly(0, [0.01, -0.01, 0.02], 0.3), EDGE_CASE_AMOUNTS
        )

    receipts = [
        {
            "po_id": po_id,
            "gr_date": rng.mostly(rng.moment()),
            "gr_amount": amount,
            "received_by": rng.skewed(num_users),
        }
        for po_id, amount in (sample_po_id_and_amount() for _ in range(240))
    ]
    invoices = [
        {
            "po_id": po_id,
            "vendor_id": rng.skewed(num_vendors),
            "invoice_date": rng.mostly(rng.moment(days=400)),
            "invoice_amount": amount,
            "entered_by": rng.skewed(num_users),
        }
        for po_id, amount in (sample_po_id_and_amount() for _ in range(260))
    ]
    entries = []
    for je_id in range(1200):
        creator = rng.skewed(num_users)
        # Each user's default approver is the next user in a five-user approval cycle.
        default_approver = creator and creator // 5 * 5 + (creator + 1) % 5
        amount = rng.mostly(round(10 ** rng.uniform(0, 5), 2), ENTRY_AMOUNTS, 0.4)
        entries.append(
            {
                "je_id": je_id,
                "je_datetime": rng.mostly(rng.moment()),
                "account": rng.mostly(
                    "COGS", [None, "Revenue", "revenue", "", "  ", "1"], 0.5
                ),
                "amount": rng.mostly(amount, EDGE_CASE_AMOUNTS),
                "created_by": creator,
                "approved_by": rng.mostly(
                    default_approver, [creator, rng.skewed(num_users)], 0.45
                ),
                "source": rng.choice([None, "System", "Manual", "manual"]),
                "description": rng.choice(
                    [None, "", " ", "\t", "Accrue rent\nsecond line"]
                ),
            }
        )
    return {
        "bronze_awards": rng.with_repeats(bronze_awards),
        "award_pages": [rng.response(bronze_awards) for _ in range(160)],
        "award_actions": rng.with_repeats(actions),
        "dim_vendor": [
            {
                "vendor_name": rng.choice(
                    [*EDGE_CASE_NAMES, *HOT_KEY_SPELLINGS, " Xo ,", "Xo, Inc."]
                ),
                "category": rng.choice([None, "Logistics", "logistics", "Facilities"]),
                "is_high_risk_flag": rng.choice([None, False, True]),
                "baseline_risk_score": rng.choice([None, NAN, 0.0, 0.4, 1.0]),
            }
            for _ in range(num_vendors)
        ],
        "dim_user": [
            {
                "user_name": rng.choice(
                    [None, "Ana Vell", "Ana Vell", "Émile Orr", "zed"]
                ),
                "role": rng.choice(
                    [None, "Controller", "controller", "Approver ", "Approver"]
                ),
                "department": rng.mostly("Procurement"),
            }
            for _ in range(num_users)
        ],
        "fact_purchase_order": orders,
        "fact_goods_receipt": receipts,
        "fact_invoice": invoices,
        "fact_journal_entry": rng.with_repeats(entries),
        "fact_journal_line": rng.with_repeats(_generate_ledger_lines(rng)),
    }


def _generate_ledger_lines(rng):
    """Generate lines for a repeated accrual and reversal, rare accounts and one large document."""
    lines = []
    for document_id in range(600):
        posted_at = rng.moment()
        amount = rng.mostly(100.0, [0.0, -100.0, 250.5, 1.005], 0.3)
        accounts = (
            rng.sample(["Cash", "COGS"], 2)
            if document_id % 2
            else ["Inventory", "Revenue"]
        )
        for account, side in zip(accounts, "DC"):
            lines.append(
                {
                    "line_id": len(lines),
                    "document_id": rng.mostly(
                        document_id if document_id % 5 else 0, odds=0.02
                    ),
                    "posted_at": rng.mostly(posted_at, [None, rng.moment(400)], 0.04),
                    "account": rng.mostly(
                        account, [None, "cash", "Revenue", "Cash"], 0.03
                    ),
                    "side": rng.mostly(side, [None, "", "d", "C"], 0.03),
                    "amount": rng.mostly(amount, EDGE_CASE_AMOUNTS, 0.04),
                }
            )
    return lines
