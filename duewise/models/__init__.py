"""Spark MLlib models trained on the register and historical sign-offs."""
