"""DataFrame operators: listing hygiene, profiles, feature-table checks, PCA,
similarity search, image preparation and embedding."""
