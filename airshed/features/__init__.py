"""Feature engineering: feed alignment, cleaning, derived features and training matrices."""
