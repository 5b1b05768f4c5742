"""Business constants shared by the operators.

They are plain module constants so a caller can pass other values to the
operator that uses them.
"""

from __future__ import annotations

import datetime as _dt

# Landing date of the feeds: the natural reporting date.
DEFAULT_AS_OF = _dt.date(2025, 6, 15)
DEFAULT_YEAR = 2025
DEFAULT_MONTH = 6

RECEIVABLE = "RECEITA"
PAYABLE = "DESPESA"

# Status that marks a settled installment on the reports.
SETTLED_STATUS = "ACQUITTED"
# Status of items that are still expected to be paid on their due date.
PENDING_STATUS = "PENDING"
# Statuses that stop an installment from being flagged overdue.
OVERDUE_EXEMPT_STATUSES = ("PAGO", "RECEBIDO", "QUITADO")
# Statuses that make an installment a candidate for a settlement lookup.
SETTLEMENT_LOOKUP_STATUSES = ("ACQUITTED", "PAGO", "RECEBIDO", "QUITADO")

# Income-statement groups, in statement order.
GROUP_REVENUE = "Operating Revenue"
GROUP_DEDUCTIONS = "Revenue Deductions"
GROUP_COSTS = "Operating Costs"
GROUP_EXPENSES = "Operating Expenses"
GROUP_FINANCIAL = "Financial Income and Expenses"
GROUP_OTHER = "Other Non-Operating Income and Expenses"
OPERATING_EXPENSE_GROUPS = (GROUP_COSTS, GROUP_EXPENSES, GROUP_DEDUCTIONS)

# Labels used by the rankings when an item has no category or no customer.
NO_CATEGORY_LABEL = "(Sem categoria)"
NO_CUSTOMER_LABEL = "(Sem cliente)"

# Runway reported when cash never goes negative.
NO_RUNWAY_DAYS = 999

# Projection type that counts as inflow; every other type is outflow.
PROJECTION_INFLOW_TYPE = "entrada"

# Page sizes of the paged feeds.
DEFAULT_PAGE_SIZE = 100
PAGE_SIZES = {"financial_accounts": 50}
