"""A small synthetic test database with far more edge cases than production data.

The data is skewed: one contact and one customer account for a third of all rows. IDs are sparse,
negative or wider than 32 bits, and some foreign keys point just past the highest stored ID.
Timestamps are tied, null, or on day, month and gap boundaries. Malformed payloads and amounts are
intentional.
"""

import json
import random
from datetime import date, timedelta

from kithbook.schema import (
    CHANNELS,
    CUSTOMER_STATUSES,
    LEAD_SCORES,
    ORDER_STATUSES,
    STAGES,
)
from tests.support import at, write_tables

NAMES = [
    "Ann Lee",
    "ann lee ",
    "Ann Le",
    "Anne Lee",
    "Ann Lea",
    "Zoë",
    "Zoë",
    "Zoe",
    "",
    " ",
]
NAMES += ["Σοφία", "ΣΟΦΊΑ", "A", "B", "📷 Studio", "📸 Studio", "Ann Eel"]
COMPANIES = [
    None,
    "",
    "  ",
    "Acme",
    " ACME ",
    "acme\t",
    "Émile & Co",
    "émile & co",
    "x" * 3000,
]
PHONES = [None, "", "n/a", "000-000-0000", "123456", "12-34-56"]
NOTES = [
    None,
    "",
    "Rang them.",
    "rang them.",
    'Said "no"\n\tagain 👍',
    "y" * 5000,
    "y" * 5000 + "z",
]
NOTES += [' C:\\temp\\, "a"\r\n#b\r']
SOURCES = [None, "", " ", "Web form", "web form ", "Unknown", "Soirée"]
AMOUNTS = [
    "0.00",
    "0.01",
    "-5.00",
    "99.99",
    "100.00",
    "100.01",
    "199.99",
    "200.00",
    "500.00",
]
RAW_AMOUNTS = [
    "12",
    " 12.50 ",
    "+7.005",
    "-0.004",
    "0019.995",
    "99999999.994",
    "1." + "4" * 50,
]
BAD_AMOUNTS = [
    None,
    "",
    "1,250.00",
    "NaN",
    "1e3",
    ".5",
    "5.",
    "12\n",
    "\t12",
    "١٢",
    "-0.005",
]
BAD_AMOUNTS += ["99999999.995", "9" * 45, "-250000000"]
TIMES = ["2024-11-17T15:48:38.491Z", "2024-11-18T03:57:56+05:30"]
TIMES += ["2024-02-29T23:59:59.999999-08:00"]
BAD_TIMES = [
    "2023-02-29T10:00:00Z",
    "2024-11-17T24:00:00Z",
    "2024-11-17 15:48:38Z",
    "2024-11-17",
]
BAD_TIMES += [
    "2024-11-17T15:48:38",
    "2024-11-17T15:48:38.1234567Z",
    TIMES[0] + "\n",
    "now",
    "",
    5,
]
BAD_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    '[{"channel": "Email"}]',
    '"{}"',
    '{"channel": "Em',
]
BAD_PAYLOADS += ["{} {}", "{}]", '{},{"seal":"1"}]', "{'channel': 'Email'}"]
BASE_TIMES = [
    "2024-01-31T23:30",
    "2024-03-01",
    "2024-06-30T23:00",
    "2024-10-03",
    "2024-12-02",
]
BASE_TIMES += ["2024-12-29", "2025-02-01", "1969-12-31T23:30"]
OFFSETS = [timedelta(hours=hours) for hours in (0, 0, 0.5, 1, 1.5, 72, -720)]


class _EdgeCaseGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.contact_ids = self.ids(90)
        self.customer_ids = sorted({42, *self.ids(30)})
        self.order_ids = self.ids(300)
        self.emails = [f"p{i}@example.com" for i in range(70)] + ["", " ", "  "]
        self.emails += [email.upper() for email in self.emails[:10]]
        self.emails += [f" {email} " for email in self.emails[:7]]

    def ids(self, count):
        id_offsets = [-(2**40), 0, 2**33, 2**60]
        return sorted(
            n + self.pick(id_offsets)
            for n in self.random.sample(range(5 * count), count)
        )

    def mostly(self, common_values, rare_values, rate=0.1):
        return self.pick(rare_values if self.random.random() < rate else common_values)

    def pointer(self, parent_ids, nullable=False, step=2):
        orphan_keys = [parent_ids[-1] + 1, parent_ids[-1] + 3, 2**63 - 1] + [
            None
        ] * nullable
        return (
            parent_ids[3]
            if self.random.random() < 1 / 3
            else self.mostly(parent_ids[::step], orphan_keys)
        )

    def time(self):
        if self.random.random() < 0.06:
            return None
        jitter = timedelta(microseconds=self.pick([0, 0, 0, 1, -1]))
        return at(self.pick(BASE_TIMES)) + self.pick(OFFSETS) + jitter

    def category(self, allowed_values, nullable=False, rate=0.1):
        invalid_values = [allowed_values[0].lower(), allowed_values[1] + " ", ""] + [
            None
        ] * nullable
        return self.mostly(allowed_values, invalid_values, rate)

    def phone(self):
        number = 5550100 + self.random.randrange(40)
        return self.mostly(
            [str(number), f"({number // 100}) {number % 100:02}"], PHONES, 0.4
        )

    def payload(self):
        fields = {
            "channel": self.mostly([*CHANNELS, None], ["SMS", "email", 3, ["Email"]]),
            "notes": self.pick(NOTES),
            "received_at": self.mostly([*TIMES, None], BAD_TIMES, 0.25),
            "Channel": "Fax",
            "app": {"channel": "Fax", "received_at": None},
        }
        sampled_fields = {
            key: value for key, value in fields.items() if self.random.random() < 0.7
        }
        return self.mostly(
            [json.dumps(sampled_fields), f" {json.dumps(sampled_fields)}\n"],
            BAD_PAYLOADS,
            0.2,
        )

    def feed(self, key, count, make_row):
        """Generate shuffled feed rows, with 10% duplicated to simulate redelivery."""
        batch_ids = self.ids(count // 2)
        rows = [
            {key: n, "batch_id": self.pick(batch_ids), **make_row()}
            for n in self.ids(count)
        ]
        rows += self.random.sample(rows, count // 10)
        self.random.shuffle(rows)
        return rows

    def stamps(self):
        return {"created_at": self.time(), "updated_at": self.time()}

    def person(self):
        return {
            "name": self.pick(NAMES),
            "company": self.pick(COMPANIES),
            "phone": self.phone(),
        }

    def stored_tables(self):
        interactions = [
            {
                "contact_id": self.pointer(self.contact_ids),
                "channel": self.category(CHANNELS, nullable=True, rate=0.3),
                "notes": self.pick(NOTES),
                "received_at": self.time(),
            }
            for _ in range(500)
        ]
        interactions += self.random.choices(interactions[:60], k=100)
        customer_contact_ids = (
            self.contact_ids[:20] + self.contact_ids[72:82] + [self.contact_ids[-1] + 2]
        )
        return {
            "contacts": [
                {"id": contact_id, "email": email, **self.person(), **self.stamps()}
                | ({"name": f"Only {i}"} if i % 4 == 1 else {})
                for i, (contact_id, email) in enumerate(
                    zip(self.contact_ids, self.emails)
                )
            ],
            "interactions": [
                {"id": n, **row} for n, row in zip(self.ids(600), interactions)
            ],
            "leads": [
                {
                    "id": lead_id,
                    "contact_id": self.pointer(self.contact_ids, step=1),
                    "lead_score": self.category(LEAD_SCORES),
                    "stage": self.category(STAGES),
                    "source": self.pick(SOURCES),
                    **self.stamps(),
                }
                for lead_id in self.ids(250)
            ],
            "customers": [
                {
                    "id": customer_id,
                    "contact_id": contact_id,
                    "since": self.pick([None, date(2024, 1, 31), date(2024, 3, 1)]),
                    "status": self.category(CUSTOMER_STATUSES),
                    "created_at": self.time(),
                }
                for customer_id, contact_id in zip(
                    self.customer_ids, customer_contact_ids
                )
            ],
            "customer_orders": [
                {
                    "id": order_id,
                    "customer_id": self.mostly(
                        [self.pointer(self.customer_ids)], [42], 0.02
                    ),
                    "description": self.pick(
                        [None, "", "Audit", " audit", "Setup", "Care", "Kit"]
                    ),
                    "amount": self.pick(AMOUNTS),
                    "status": self.category(ORDER_STATUSES),
                    **self.stamps(),
                }
                for order_id in self.order_ids
            ],
        }

    def feeds(self):
        new_emails = [f"new{i}@example.com" for i in range(90)]

        def make_contact_import():
            email = self.mostly(new_emails, [*self.emails[:8], None], 0.15)
            return {
                **self.person(),
                "name": self.mostly(NAMES, [None], 0.03),
                "email": email,
            }

        def make_lead_import():
            return {
                "email": self.mostly(self.emails, [*new_emails[:5], None], 0.25),
                "lead_score": self.category(LEAD_SCORES, nullable=True, rate=0.05),
                "stage": self.category([*STAGES, "Won", None], rate=0.05),
                "source": self.pick(SOURCES),
            }

        def make_order_import():
            return {
                "email": self.mostly(self.emails[:22], [*new_emails[:5], None]),
                "amount": self.mostly(RAW_AMOUNTS, BAD_AMOUNTS, 0.15),
                "status": self.category([*ORDER_STATUSES, None], rate=0.03),
            }

        def make_stage_move():
            return {
                "contact_id": self.pointer(self.contact_ids, nullable=True),
                "stage": self.category(STAGES, nullable=True),
                "moved_at": self.time(),
            }

        def make_order_update():
            order_id = self.pointer(self.order_ids, nullable=True)
            return {
                "order_id": order_id,
                "status": self.category(ORDER_STATUSES, nullable=True),
            }

        def make_interaction_message():
            contact_id = self.pointer(self.contact_ids, nullable=True)
            return {"contact_id": contact_id, "payload": self.payload()}

        def make_erasure_request():
            return {"email": self.mostly(self.emails[::3], [new_emails[0], None], 0.2)}

        return {
            "contact_imports": self.feed("line_id", 240, make_contact_import),
            "lead_imports": self.feed("line_id", 200, make_lead_import),
            "order_imports": self.feed("line_id", 300, make_order_import),
            "stage_moves": self.feed("move_id", 200, make_stage_move),
            "order_updates": self.feed("update_id", 200, make_order_update),
            "interaction_feed": self.feed("message_id", 400, make_interaction_message),
            "erasure_requests": self.feed("request_id", 60, make_erasure_request),
        }


def write_edge_case_tables(data_dir, seed=1):
    generator = _EdgeCaseGenerator(seed)
    return write_tables(data_dir, **generator.stored_tables(), **generator.feeds())
