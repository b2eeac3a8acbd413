"""DataFrame -> DataFrame operators: cleaning, features, balancing, reports and quality checks."""
