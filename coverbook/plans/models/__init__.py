"""Models fitted to the policy book with Spark ML."""
