"""Job queue management and log parsing for the worker fleet that makes the API calls."""
