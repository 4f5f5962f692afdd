"""Data quality audit covering completeness, uniqueness and seven format rules."""
