"""DataFrame operators: cleansing, quality rules, faults, history and tracking analytics."""
