"""Column expressions used by the operators; all are Spark built-ins."""

from graphyard.functions.text import field, has_tab, relationship_kind, strip_cr, tab_fields

__all__ = ["field", "has_tab", "relationship_kind", "strip_cr", "tab_fields"]
