"""Analyses of tariffs, charges, reviews and customers on top of the control table."""
