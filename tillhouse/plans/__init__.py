"""Raw, bronze, silver and gold warehouse tables and the pipelines that build them."""
