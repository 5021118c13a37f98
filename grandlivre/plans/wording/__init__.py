"""Analyses of ledger labels and the effects of rewrite rules on them."""
