"""plans of starloom."""
