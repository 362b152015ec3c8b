"""Health checks for the topic and its consumers."""
