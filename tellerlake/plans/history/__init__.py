"""Replicas, histories and ledgers driven by the CDC log rather than the refresh schedule."""
