"""DataFrame transformations that prepare, validate and describe sensor data."""
