"""Read tables with their declared schemas and publish output atomically."""
