"""The bank's batch jobs, grouped by the team that runs them."""
