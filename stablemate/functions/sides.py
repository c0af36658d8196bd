"""SQL expression templates that are defined once and rendered for both teammates.

In a template, ``{n}`` is the current side's number (1 or 2) and ``{other}`` is the teammate's.
"""

SIDES = (1, 2)
TIE = "TIE"


def render_for_side(template: str, side: int) -> str:
    """Render the template for the given side."""
    return template.format(n=side, other=3 - side)


def render_for_both_sides(prefix: str = "d", **templates: str) -> list[str]:
    """Render two aliased expressions per keyword: ``wins=...`` produces ``d1_wins`` and ``d2_wins``."""
    return [
        f"{render_for_side(template, side)} AS {prefix}{side}_{name}"
        for name, template in templates.items()
        for side in SIDES
    ]


def winner(*conditions: str, draw: str = TIE, award: str = "driver_{n}_code") -> str:
    """Return the code of the first side to meet a condition, checked in order. Null conditions count as false."""
    cases = " ".join(
        f"WHEN {render_for_side(condition, side)} THEN {render_for_side(award, side)}"
        for condition in conditions
        for side in SIDES
    )
    return f"CASE {cases} ELSE '{draw}' END"


def wins(winner_code: str) -> str:
    """Return an aggregate template that counts a side's wins. If teammates share a code, the win counts for both."""
    return f"count_if({winner_code} = driver_{{n}}_code)"
