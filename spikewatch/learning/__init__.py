"""Models trained on the daily counts and on analyst labels."""
