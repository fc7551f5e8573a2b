"""Spark MLlib models trained on form answers, then saved and reloaded for scoring."""
