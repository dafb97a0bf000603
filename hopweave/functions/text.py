"""Convert string templates to SQL expressions."""

from string import Formatter


def template_to_sql(template: str) -> str:
    """Build SQL that replaces each ``{column}`` in ``template`` with its value or ``'null'``."""
    parts = []
    for literal, column, _, _ in Formatter().parse(template):
        parts.append("'" + literal.replace("\\", "\\\\").replace("'", "\\'") + "'")
        if column:
            parts.append(f"nvl(string({column}), 'null')")
    return f"concat({', '.join(parts)})"
