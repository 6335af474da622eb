"""Configurable business codes used in the source tables."""

import tomllib
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Profile:
    """Business codes for one operator and collecting bank. All codes are matched exactly."""

    aggregator: str = "AGG_A"  # the collecting bank being reconciled
    service: str = "CDM"  # cash deposit machine; its request IDs contain this substring
    success: str = "S"  # request statuses
    failure: str = "F"
    pending: str = "P"
    reversed: str = "R"
    accepted: str = "Accept"  # limit decisions
    rejected: str = "Reject"
    recharge: str = "recharge"  # ledger comments
    charge: str = "charge"
    reversal: str = "charge-reversed"
    credit: str = "CR"  # ledger directions
    debit: str = "DR"
    placeholders: tuple[str, ...] = (
        "",
        "NA",
    )  # logged when the bank reference is missing
    # Root causes an analyst can confirm for a break: a log, credit or bank error, or no fault.
    causes: tuple[str, ...] = (
        "log_error",
        "paid_in_error",
        "limit_refused",
        "credit_misposted",
        "credit_not_sent",
        "double_credit",
        "wrong_credit_amount",
        "statement_pending",
        "reference_reused",
        "no_cash",
        "reference_lost",
        "cash_miscounted",
        "no_fault",
    )

    @classmethod
    def load(cls, path: str) -> "Profile":
        """Load a profile from a TOML file, using the defaults for any omitted codes."""
        with open(path, "rb") as file:
            overrides = tomllib.load(file)
        return cls(
            **{
                name: tuple(v) if isinstance(v, list) else v
                for name, v in overrides.items()
            }
        )

    @property
    def succeeded(self) -> Column:
        """Whether the request is a successful deposit."""
        return F.col("processing_status") == self.success

    @property
    def failed(self) -> Column:
        """Whether the request is a failed deposit."""
        return F.col("processing_status") == self.failure

    @property
    def concluded(self) -> Column:
        """Whether the request has a terminal status. Cash may have been taken even if it failed."""
        return F.col("processing_status").isin(self.success, self.failure)

    @property
    def has_reference(self) -> Column:
        """Whether the request has a bank reference that is not a placeholder."""
        return ~F.col("ref_no").isin(*self.placeholders)

    @property
    def service_id(self) -> Column:
        """Whether `log_id` belongs to the cash deposit channel."""
        return F.col("log_id").contains(self.service)

    @property
    def deposit_entry(self) -> Column:
        """Whether the ledger entry is a deposit recharge, fee or fee reversal."""
        return F.col("comments").isin(self.recharge, self.charge, self.reversal)


DEFAULT_PROFILE = Profile()
