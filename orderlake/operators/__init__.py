"""DataFrame transformations: cleaning, reports and analytics over order lines."""
