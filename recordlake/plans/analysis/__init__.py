"""Customer update frequency and age analysis."""
