"""Query plans: silver cleansing, the gold star, analytics, reports, quality checks and loads."""
