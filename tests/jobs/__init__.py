"""End-to-end job tests on complete datasets."""
