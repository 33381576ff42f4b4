"""Built-in model and converter adapters for the enrichment and conversion jobs."""
