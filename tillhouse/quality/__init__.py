"""Data quality checks for incoming deliveries and the published star schema."""
