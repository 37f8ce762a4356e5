"""Readers and writers for ledger, landing-feed and experiment tables."""
