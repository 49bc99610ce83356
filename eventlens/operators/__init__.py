"""DataFrame operators, one module per area of the calendar's data."""
