"""Models of operators' expenses, fitted and applied on Spark."""
