"""Publisher lifecycle analytics: applications, audits, retention and churn."""
