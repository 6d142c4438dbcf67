"""DataFrame operators over whole ledger tables."""
