"""Source readers for raw deliveries, CSV files and message topics."""
