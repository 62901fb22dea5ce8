"""Plans: the DataFrame transformations behind each table and report."""
