"""CSV input helpers for tests that run a deployment in a temporary directory. All employee data is synthetic."""

import uuid
from dataclasses import replace
from datetime import date

HEADER = "employee_id,email,hire_date,updated_at,is_active,department,salary"
TARGETS = (
    "department,target_avg_salary,target_headcount\nSales,50000,10\n it ,70000,5\n"
)


def march_date(day: int) -> date:
    return date(2026, 3, day)


def record(employee_id: str, updated_day: int = 1, **overrides: str) -> str:
    """Build a valid CSV line last updated on the given day of March 2026, then apply any field ``overrides``."""
    defaults = {
        "email": f"{employee_id.lower()}@x.example",
        "hire_date": "2020-05-17",
        "updated_at": f"{march_date(updated_day)} 08:00:00",
        "is_active": "true",
        "department": "Sales",
        "salary": "60000",
    }
    return ",".join([employee_id, *(defaults | overrides).values()])
