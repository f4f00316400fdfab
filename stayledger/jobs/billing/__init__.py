"""Billing jobs: balances, ledgers, payments and invoices."""
