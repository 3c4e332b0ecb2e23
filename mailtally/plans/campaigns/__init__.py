"""Message and flow performance jobs."""
