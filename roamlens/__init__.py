"""roamlens: rating analytics and recommendations for a travel rating service, on Apache Spark."""
