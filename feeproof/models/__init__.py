"""Models trained on operations, charges and review outcomes."""
