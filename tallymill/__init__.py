"""Text, retail, order and sensor analytics as Spark jobs. See README.md for an overview."""
