"""Error and abuse detection: sudden changes, improper payments, linked accounts and fake traffic."""
