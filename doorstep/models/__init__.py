"""Models for listings and visits. Each is trained on Spark, saved to a directory and loaded from there for inference."""
