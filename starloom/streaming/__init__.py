"""streaming of starloom."""
