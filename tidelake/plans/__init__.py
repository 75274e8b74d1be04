"""Query plans: lake layers, the star schema, reports and the daily jobs."""
