"""Tests for the ledgerline package."""
