"""Models trained on corpus counts and passenger records."""
