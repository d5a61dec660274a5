"""DataFrame-to-DataFrame operators for ledger attribution and reporting."""
