"""Sales, customer and product reports over the warehouse tables."""
