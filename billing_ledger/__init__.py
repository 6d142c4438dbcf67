"""Billing and receivables for practices that charge by the session, as Spark jobs.

The ledger (tenants, logins, clients, sessions, invoices, payments and share
links) is a set of DataFrames; every operator reads whole tables for all
tenants at once and returns new DataFrames.
"""

from billing_ledger.sources.ledger import Ledger, read_ledger

__all__ = ["Ledger", "read_ledger"]
