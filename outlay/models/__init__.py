"""Spark ML models trained on contract data: predictions, peer groups, themes and audit scores."""
