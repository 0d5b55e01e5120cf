"""The ledger, the functional income statement and the budget."""
