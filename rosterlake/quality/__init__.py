"""Data quality: rules, the check runner, model tests, the quality gate, the audit trail and monitors."""
