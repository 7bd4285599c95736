"""Data sources and sinks: the input folder, CSV deliveries, the warehouse and scratch storage."""
