"""Finance reports: payouts, earner rankings and revenue breakdowns."""
