"""Models for churn, penalty risk, application approval, earnings and publisher segmentation."""
