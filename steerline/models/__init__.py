"""Models trained on archived vehicle positions."""
