"""Machine learning models trained on the results data."""
