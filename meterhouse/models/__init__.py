"""Models trained on cleaned trips."""
