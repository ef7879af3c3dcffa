"""Return rates, data profiles and dashboard metrics for labeled orders."""
