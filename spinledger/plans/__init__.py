"""DataFrame transformations for the listening domain. Nothing in this package modifies a table."""
