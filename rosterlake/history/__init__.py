"""SCD Type 2 employee history: construction, point-in-time queries and maintenance."""
