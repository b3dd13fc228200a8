"""operators of starloom."""
