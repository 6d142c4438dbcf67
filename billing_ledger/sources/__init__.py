"""Reading and publishing ledger snapshots, requests and the issuer profile."""
