"""DataFrame transformations: fee reconciliation and its skew-safe building blocks."""
