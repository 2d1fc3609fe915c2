"""Machine learning models trained on messages and user activity."""
