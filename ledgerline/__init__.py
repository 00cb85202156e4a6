"""Ledgerline turns messy news articles into a warehouse of company ARR observations."""
