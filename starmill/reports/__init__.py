"""Business reports that the star schema is designed for. All order statuses are included unless otherwise noted."""
