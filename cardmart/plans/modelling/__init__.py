"""Build, validate and publish a star schema from a flat download."""
