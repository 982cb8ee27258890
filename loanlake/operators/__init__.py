"""DataFrame-to-DataFrame operators of the loan workflow."""
