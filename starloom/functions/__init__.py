"""functions of starloom."""
