"""Feature definitions for each credit history table: record-level measures that are aggregated per applicant.

Feature names have the format ``<prefix><measure>_<statistic>``. Derived measure names already include the prefix, so
it appears twice, as in ``inst_inst_payment_gap_mean``. Stored models and reports depend on these names.
"""

from dataclasses import dataclass

from riskloom.conventions import MISSING_DATE_SENTINEL


@dataclass(frozen=True)
class Measure:
    """A record-level value, defined by a SQL template with placeholders for its source columns."""

    name: str
    template: str
    sources: tuple[str, ...]
    is_flag: bool = False

    @property
    def formula(self) -> str:
        return self.template.format(*self.sources)


@dataclass(frozen=True)
class FeatureBlock:
    """A history table, its measures, and an optional status column for per-status record counts."""

    module: str
    table: str
    prefix: str
    measures: tuple[Measure, ...]
    status_column: str | None = None
    status_label: str = "status"

    def status_feature(self, token: str) -> str:
        return f"{self.prefix}{self.status_label}_{token}_count"


def passthrough_measures(*columns: str) -> tuple[Measure, ...]:
    return tuple(Measure(name, "{}", (name,)) for name in columns)


def derived_measure(name: str, template: str, *source_cols: str) -> Measure:
    return Measure(name, template, source_cols)


def ratio_measure(name: str, numerator: str, denominator: str) -> Measure:
    return derived_measure(name, "try_divide({}, {})", numerator, denominator)


def flag_measure(name: str, template: str, *source_cols: str) -> Measure:
    """Create a measure that is 1 when the condition is true and 0 when it is false or null."""
    return Measure(name, template, source_cols, is_flag=True)


# Unlike greatest(), this returns null if either operand is null.
_POSITIVE_DIFF_TEMPLATE = "if({0} < {1}, 0, double({0}) - {1})"
_IN_ARREARS = ("{} > 0 OR {} > 0", "sk_dpd", "sk_dpd_def")

# Aggregated per credit first; the bureau block then rolls those results up per applicant.
BUREAU_BALANCE = FeatureBlock(
    "bureau_balance",
    "bureau_balance",
    "bureau_bb_",
    (
        *passthrough_measures("months_balance"),
        # Any status other than on time (0), closed (C) or unknown (X) counts as delinquent, including null.
        flag_measure(
            "bureau_bb_delinquent_flag",
            "coalesce({} NOT IN ('0', 'C', 'X'), true)",
            "status",
        ),
    ),
)

BUREAU = FeatureBlock(
    "bureau",
    "bureau",
    "bureau_",
    (
        *passthrough_measures(
            "days_credit", "days_credit_enddate", "credit_day_overdue"
        ),
        *passthrough_measures(
            "amt_credit_sum", "amt_credit_sum_debt", "amt_credit_max_overdue"
        ),
    ),
    status_column="credit_active",
    status_label="credit_active",
)

PREVIOUS_APPLICATIONS = FeatureBlock(
    "previous_application",
    "previous_application",
    "prev_",
    (
        *passthrough_measures(
            "amt_application", "amt_credit", "amt_annuity", "amt_down_payment"
        ),
        *passthrough_measures("rate_down_payment", "cnt_payment"),
        derived_measure(
            "days_decision", f"nullif({{}}, {MISSING_DATE_SENTINEL})", "days_decision"
        ),
        ratio_measure("prev_credit_application_ratio", "amt_credit", "amt_application"),
        ratio_measure("prev_annuity_credit_ratio", "amt_annuity", "amt_credit"),
    ),
    status_column="name_contract_status",
)

POS_CASH = FeatureBlock(
    "pos_cash",
    "pos_cash_balance",
    "pos_",
    (
        *passthrough_measures(
            "months_balance",
            "sk_dpd",
            "sk_dpd_def",
            "cnt_instalment",
            "cnt_instalment_future",
        ),
        flag_measure("pos_delinquency_flag", *_IN_ARREARS),
        ratio_measure(
            "pos_future_to_total_inst_ratio", "cnt_instalment_future", "cnt_instalment"
        ),
    ),
    status_column="name_contract_status",
)

CREDIT_CARD = FeatureBlock(
    "credit_card",
    "credit_card_balance",
    "cc_",
    (
        *passthrough_measures(
            "months_balance",
            "amt_balance",
            "amt_credit_limit_actual",
            "amt_drawings_current",
        ),
        *passthrough_measures(
            "amt_payment_current", "amt_total_receivable", "sk_dpd", "sk_dpd_def"
        ),
        ratio_measure("cc_utilization_ratio", "amt_balance", "amt_credit_limit_actual"),
        ratio_measure(
            "cc_payment_receivable_ratio", "amt_payment_current", "amt_total_receivable"
        ),
        flag_measure("cc_delinquency_flag", *_IN_ARREARS),
    ),
)

INSTALLMENTS = FeatureBlock(
    "installments",
    "installments_payments",
    "inst_",
    (
        *passthrough_measures(
            "amt_instalment", "amt_payment", "days_instalment", "days_entry_payment"
        ),
        derived_measure("inst_payment_gap", "{} - {}", "amt_payment", "amt_instalment"),
        ratio_measure("inst_payment_ratio", "amt_payment", "amt_instalment"),
        flag_measure(
            "inst_underpayment_flag", "{} < {}", "amt_payment", "amt_instalment"
        ),
        flag_measure(
            "inst_overpayment_flag", "{} > {}", "amt_payment", "amt_instalment"
        ),
        derived_measure(
            "inst_days_late",
            _POSITIVE_DIFF_TEMPLATE,
            "days_entry_payment",
            "days_instalment",
        ),
        derived_measure(
            "inst_days_early",
            _POSITIVE_DIFF_TEMPLATE,
            "days_instalment",
            "days_entry_payment",
        ),
        flag_measure(
            "inst_late_payment_flag", "{} > {}", "days_entry_payment", "days_instalment"
        ),
    ),
)

APPLICANT_BLOCKS = (BUREAU, PREVIOUS_APPLICATIONS, POS_CASH, CREDIT_CARD, INSTALLMENTS)
