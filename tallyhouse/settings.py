"""Business constants shared across jobs."""

from datetime import UTC, datetime

# The stablecoin used as a proxy for the US dollar.
USDT = "USDT"

# Transaction statuses.
COMPLETED = "completed"
FAILED = "failed"
CANCELLED = "cancelled"
PENDING = "pending"
TERMINAL_STATUSES = (COMPLETED, FAILED, CANCELLED)

# Valid account verification levels.
KYC_LEVELS = (0, 1, 2, 3, 4)

# Default run time for named queries, fixed so that results are reproducible.
DEFAULT_RUN_TIME = datetime(2025, 5, 1, 2, tzinfo=UTC)

# Fallback pseudonymization secret. Sessions that process real user data should configure their own.
DEFAULT_ERASURE_SECRET = "erasure-1:"
