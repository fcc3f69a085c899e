"""Jobs and reports on the general ledger."""
