"""Read-only summaries of the feature store and the forecast log."""
