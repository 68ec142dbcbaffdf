"""Dashboard reports on top of the star schema."""
