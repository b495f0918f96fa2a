"""Query plans: the daily questions, reports and jobs built from the operators."""
