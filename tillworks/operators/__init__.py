"""General-purpose DataFrame operators designed so that key skew cannot overload a task."""
