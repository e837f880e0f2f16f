"""General-purpose DataFrame operators that handle key skew while keeping results exact."""
