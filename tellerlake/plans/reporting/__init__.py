"""Dashboard feeds, statements and customer reports."""
