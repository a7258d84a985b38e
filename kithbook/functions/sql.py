"""DuckDB SQL value lists and column expressions shared by the reference queries."""

from collections.abc import Iterable

CHANNELS = "('Email', 'Telegram', 'Slack', 'Phone', 'Meeting')"
LEAD_SCORES = "('Hot', 'Warm', 'Cold')"
STAGES = "('New', 'Contacted', 'Qualified', 'Won', 'Lost')"
CUSTOMER_STATUSES = "('Active', 'Paused', 'Churned')"
ORDER_STATUSES = "('Pending', 'Paid', 'Refunded')"

CLOCK = "TIMESTAMPTZ '2025-01-01 00:00:00+00'"
CLOCK_DATE = "DATE '2025-01-01'"

AMOUNT_IS_NUMBER = "regexp_full_match(amount, ' *[+-]?[0-9]+([.][0-9]+)? *')"
PARSED_AMOUNT = f"if({AMOUNT_IS_NUMBER}, try_cast(amount AS DECIMAL(10, 2)), NULL)"


def fold_case(text: str) -> str:
    """Trim and lowercase text. DuckDB ignores context, so substitute Greek final sigma first."""
    final_sigma = rf"regexp_replace(trim({text}, ' '), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')"
    return f"nullif(lower({final_sigma}), '')"


def utc_date(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def utc_month(timestamp: str) -> str:
    return f"date_trunc('month', {utc_date(timestamp)})::DATE"


def total_where(condition: str) -> str:
    """Sum the amounts matching the condition, defaulting to 0.00."""
    return f"coalesce(sum(if({condition}, amount, 0)), 0)::DECIMAL(20, 2)"


def mean_rounded_to_cents(total: str, count: str) -> str:
    """Compute the mean in integer cents, because DuckDB divides decimals in floating point."""
    cents = f"(2 * abs({total} * 100)::HUGEINT + {count}) // (2 * {count})"
    return f"((sign({total}) * ({cents}))::DECIMAL(18, 0) * 0.01)::DECIMAL(10, 2)"


def tier(value: str) -> str:
    return f"if({value} < 200, 'Bronze', if({value} < 500, 'Silver', 'Gold'))"


def union_all(statements: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)
