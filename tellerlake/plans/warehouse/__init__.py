"""Build the silver, history, dimension, fact and mart tables from bronze."""
