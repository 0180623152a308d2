"""Loan reporting: clean, audit, join and report on the loan extracts."""
