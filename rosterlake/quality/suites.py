"""Check suites that supplement the declared tests and the quality gate: one in SQL and one for non-HR tables."""

from datetime import date

from rosterlake.quality import rules
from rosterlake.quality.checks import WARN, Check, sql_check

FACT_SQL_CHECKS = (
    sql_check(
        name="email_shape",
        description="An email holds exactly one @.",
        table="stored_fact",
        sql="SELECT count(*) FROM stored_fact WHERE regexp_count(email, '@') != 1",
    ),
    sql_check(
        name="loaded_before_update",
        description="A row is written after the change that it holds.",
        table="stored_fact",
        sql="SELECT count(*) FROM stored_fact WHERE loaded_at < updated_at",
        severity=WARN,
    ),
    sql_check(
        name="worst_duplicate",
        description="No employee has several rows; the count is that of the worst case.",
        table="stored_fact",
        sql="""
            SELECT max(copies)
            FROM (SELECT count(employee_id) AS copies FROM stored_fact GROUP BY employee_id)
            WHERE copies > 1""",
    ),
    sql_check(
        name="zero_salary",
        description="Staff are paid.",
        table="stored_fact",
        sql="SELECT count(*) FROM stored_fact WHERE salary = 0",
        severity=WARN,
    ),
    sql_check(
        name="grade_present",
        description="Each row has a pay grade.",
        table="stored_fact",
        sql="SELECT count(*) FROM stored_fact WHERE pay_grade IS NULL",
    ),
)


def build_order_tests(today: date) -> list[Check]:
    """Build the checks for the ``lineitem``, ``orders`` and ``customer`` tables."""
    return [
        Check(
            "line_key_unique", "lineitem", rules.unique("l_orderkey", "l_linenumber")
        ),
        Check(
            "line_order_exists",
            "lineitem",
            rules.relationships("l_orderkey", "orders", "o_orderkey"),
        ),
        Check(
            "line_quantity_non_negative", "lineitem", rules.non_negative("l_quantity")
        ),
        Check("order_customer_not_null", "orders", rules.not_null("o_custkey")),
        Check(
            "order_customer_exists",
            "orders",
            rules.relationships("o_custkey", "customer", "c_custkey"),
        ),
        Check(
            "order_status_accepted",
            "orders",
            rules.accepted_values("o_orderstatus", ["F", "O"]),
        ),
        Check("order_not_future", "orders", rules.not_after("o_orderdate", today)),
        Check("balance_non_negative", "customer", rules.non_negative("c_acctbal")),
    ]
