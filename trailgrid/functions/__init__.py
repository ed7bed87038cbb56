"""Column expressions: geometry, calendar, tags and CSV fields."""
