"""Generate small, random source tables with duplicates, skew and malformed data for tests.

Values are sampled from small pools, so IDs repeat, timestamps tie and rows fall exactly on midnight
or a tolerance boundary. Keys are skewed (by default, one hot value gets a third of the rows), any
field may be null, and some statement lines are deliberately corrupted.
"""

import random
from collections.abc import Sequence
from datetime import datetime, timedelta

from tests.support import tables
from tests.support.tables import Rows

# U+FF5E sorts before U+1F600 by code point, but after it in UTF-16.
_EDGE_CASE_TEXTS = ["", " ", "NA", "nan", "～", "\U0001f600"]
_IDS = [
    *(f"CDM{n}" for n in range(150)),
    "xCDM7",
    "cdm8",
    "OTC9",
    " CDM1",
    "CDM～",
    "R3",
]
_REFERENCES = [
    *(f"R{n}" for n in range(120)),
    *("007", "7.0", " 7", "07.0.0", "tr5", "TR5", "0.0", "ß1", "SS1", "CDM3"),
    *_EDGE_CASE_TEXTS,
]
_CARDS = [*(f"K{n}" for n in range(8)), "W1", "", "～"]
_AGENTS = [*(f"C{n}" for n in range(12)), *_EDGE_CASE_TEXTS]
_WALLETS = [f"W{n}" for n in range(25)]
_AMOUNTS = [
    100,
    100,
    200,
    300,
    400,
    500,
    0,
    -100,
    "0.01",
    "99.99",
    70_000,
    100_000,
    250_000,
]
_DAYS = [
    "07-15",
    "06-30",
    "07-01",
    "07-14",
    "07-16",
    "07-24",
    "07-25",
    "07-31",
    "08-01",
    "08-02",
]
_SECONDS = [
    43_200,
    0,
    1,
    300,
    43_201,
    43_350,
    43_500,
    44_100,
    45_000,
    46_800,
    86_100,
    86_399,
]
_MICROSECONDS = [0, 0, 0, 1, 500_000, 999_999]

_FILES = [
    "2022/08/03/statement_20220802.txt",
    "2022/08/03/statement_20220802_2 b+%.txt",
    "2022/08/03/statement_20220802.txt.tmp",
    "2022/08/03/statement_20220802.TXT",
    "2022/08/03/statement_20220802/inner.txt",
    "2022/08/03/payout_20220802.txt",
    "2022/08/03/statement_20220715_corrected.txt",
    "2022/08/02/statement_20220801.txt",
    "2022/08/04/statement_20220802_resent.txt",
    "2022/06/31/statement_20220630.txt",
    "2022/08/05/statement_20221301.txt",
    "old/2022/08/03/statement_20220802.txt",
    "a/b/c/statement_.txt",
]
_BAD_FIELDS = [
    *(
        "1e3",
        "1.234",
        "+5",
        "1,000",
        ".5",
        "5.",
        "\t5",
        "١",
        "12345678901234567",
        "a|b",
    ),
    *(
        "2022-06-31 10:00:00",
        "2022-07-15",
        "2022-07-15T10:00:00",
        "2022-07-15 24:00:00",
    ),
    *("2022-07-15 10:00:60", "2022-07-15 10:00:00.1234567", "2022-7-15 10:00:00"),
]


def generate_messy_tables(seed: int, size: int = 300) -> dict[str, Rows]:
    """Generate rows for all source tables, with roughly `size` rows in the larger ones."""
    generator = _RandomDataGenerator(seed)
    rows_by_table = {
        "request_log": [generator.request() for _ in range(2 * size)],
        "wallet_ledger": [generator.ledger_entry() for _ in range(size)],
        "client_dim": [generator.listing() for _ in range(size // 8)],
        "limit_accept_log": [generator.decision() for _ in range(size // 8)],
        "limit_credit_ledger": [generator.limit_credit() for _ in range(size // 8)],
        "bank_statement": [generator.bank_row() for _ in range(size)],
    }
    for rows in rows_by_table.values():
        rows += generator.choices(rows, k=len(rows) // 10)
        generator.shuffle(rows)
    lines = tables.make_statement_rows("2022/08/07/statement_20220806_nil.txt")
    for path in _FILES:
        lines += tables.make_statement_rows(
            path, *(generator.line() for _ in range(size // 10))
        )
    resent_rows = rows_by_table["bank_statement"][: size // 10]
    lines += tables.make_statement_rows(
        "2022/08/04/statement_20220716_corrected.txt",
        *(
            "|".join(
                _format_fields(row | {"transaction_amount": generator.pick(_AMOUNTS)})
            )
            for row in resent_rows
        ),
        f"Rows in file|{len(resent_rows)}",
    )
    rows_by_table["request_log"] += [
        row | {"processing_status": "R", "log_date_time": generator.time()}
        for row in rows_by_table["request_log"][: size // 20]
    ]
    for path in (
        "2022/08/10/statement_20220809.txt",
        "2022/08/11/statement_20220810.txt",
    ):
        lines += tables.make_statement_rows(
            path, *(generator.line() for _ in range(size // 10))
        )
    reviews = [generator.verdict() for _ in range(size // 2)]
    return rows_by_table | {
        "statement_lines": lines,
        "break_reviews": reviews + reviews[: size // 20],
    }


def _format_fields(row: dict) -> list[str]:
    return ["" if value is None else str(value) for value in row.values()]


class _RandomDataGenerator(random.Random):
    def pick(self, values: Sequence, hot: float = 1 / 3):
        """Return None (4% of calls), the first value with probability `hot`, or a random value."""
        draw = self.random()
        return (
            None
            if draw < 0.04
            else values[0] if draw < 0.04 + hot else self.choice(values)
        )

    def time(self) -> datetime | None:
        day = self.pick(_DAYS)
        second = self.pick(_SECONDS, hot=0.1)
        if day is None:
            return None
        second = self.randrange(42_900, 43_800) if second is None else second
        offset = timedelta(seconds=second, microseconds=self.choice(_MICROSECONDS))
        return datetime.fromisoformat(f"2022-{day}") + offset

    def own_reference(self, source_prefix: str) -> str | None:
        """Return a shared or source-specific reference with equal probability."""
        is_shared = self.random() < 0.5
        return (
            self.pick(_REFERENCES, hot=0.05)
            if is_shared
            else f"{source_prefix}{self.randrange(200)}"
        )

    def request(self) -> dict:
        return tables.request(
            self.pick(_IDS, hot=0.05),
            self.pick(_AMOUNTS),
            self.time(),
            self.pick(["S", "F", "F", "S", "P", "s"]),
            ref_no=self.own_reference("00"),
            client_id=self.pick(_AGENTS),
            card_no=self.pick(_CARDS),
            agg_id=self.pick(["AGG_A", "AGG_B", "agg_a"], hot=0.7),
            processing_desc=self.pick(
                ["done", "Done", "café", "café", *_EDGE_CASE_TEXTS]
            ),
            trans_type=self.pick(["CR", "DR"]),
        )

    def ledger_entry(self) -> dict:
        return tables.ledger_entry(
            self.pick([*_IDS, "CDMx", "CDMy"], hot=0.05),
            self.pick(_AMOUNTS),
            self.time(),
            self.pick(_WALLETS),
            comments=self.pick(
                ["recharge", "charge", "charge-reversed", "Recharge", "other"]
            ),
            trans_type=self.pick(["CR", "DR", "cr"]),
        )

    def listing(self) -> dict:
        agents = [*_AGENTS[:6], *(f"D{n}" for n in range(12))]
        return tables.listing(self.pick(agents, hot=0.1), self.pick(_WALLETS, hot=0.1))

    def decision(self) -> dict:
        status = self.pick(["Accept", "Accept", "Reject", "ACCEPT"])
        log_id = self.pick(_IDS[-14:], hot=0.1)
        return tables.decision(
            log_id, self.time(), status, reason=self.pick(["checked", "auto"])
        )

    def limit_credit(self) -> dict:
        return tables.limit_credit(
            self.pick(_IDS[-14:], hot=0.1), self.pick(_AMOUNTS), self.time()
        )

    def bank_row(self) -> dict:
        return tables.bank_row(
            self.own_reference(""),
            self.pick(_AMOUNTS),
            self.time(),
            self.pick(_CARDS),
            request_id=self.pick(["Q1", "Q2", *_EDGE_CASE_TEXTS]),
            fncl_posted_date=self.time(),
            time_of_deposit=self.pick(["12:00:00", "1200"]),
        )

    def verdict(self) -> dict:
        causes = [
            "no_cash",
            "NO_CASH",
            "log_error",
            " double_credit",
            *_EDGE_CASE_TEXTS,
        ]
        return tables.verdict(
            self.pick([*_IDS, "CDMx", " "]), self.pick(causes), self.time()
        )

    def line(self) -> str:
        fields = _format_fields(self.bank_row())
        draw = self.random()
        if draw < 0.05:
            return self.choice(
                ["", "TOTAL|3", "||||||", "Id|Card|Txn|Amount|Date|Posted|Time"]
            )
        if draw < 0.3:
            fields[self.randrange(3, 6)] = self.choice(_BAD_FIELDS)
        return (" | " if draw > 0.9 else "|").join(fields)
