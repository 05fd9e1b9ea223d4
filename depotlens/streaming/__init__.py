"""Continuously updated reports on Structured Streaming."""

from .continuous import (
    daily_ledger_totals,
    daily_ledger_totals_stream,
    stock_position,
    stock_position_stream,
    workflow_status_stream,
    workflow_statuses,
)

__all__ = [
    "daily_ledger_totals", "daily_ledger_totals_stream", "stock_position", "stock_position_stream",
    "workflow_status_stream", "workflow_statuses",
]
