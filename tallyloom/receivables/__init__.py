"""Accounts receivable: billings, payments and open balances."""
