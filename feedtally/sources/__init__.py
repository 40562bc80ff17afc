"""Feed tables, topic streams and the stored summary."""
