"""sources of starloom."""
