"""Models trained on the ledger and the log, for job prioritization and capacity planning."""
