"""Shared fragments of the reference SQL (DuckDB dialect) used by the tests.

The reference SQL states, independently of the Spark code, what each query
returns; tests run it over the same tables and compare.
"""

from __future__ import annotations


def iso_day(expr: str) -> str:
    """Date of an exact, valid ``yyyy-mm-dd`` text, else NULL."""
    return (
        f"(CASE WHEN regexp_matches({expr}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
        f"THEN CAST(try_strptime({expr}, '%Y-%m-%d') AS DATE) END)"
    )


def money_sum(expr: str) -> str:
    return f"CAST(sum(CAST({expr} AS DECIMAL(14,2))) AS DOUBLE)"


def money_sum0(expr: str) -> str:
    return f"coalesce({money_sum(expr)}, 0.0)"


ENRICHED_LOSSES = f"""
  SELECT l.id, l.loss_date, {iso_day('l.loss_date')} AS loss_day, l.product_id,
         p.name AS product_name, p.category, l.quantity, l.motive, l.value,
         l.user_id, u.name AS user_name, l.comment, l.created_at
  FROM losses l
  JOIN products p ON p.id = l.product_id
  JOIN users u ON u.id = l.user_id
"""

# A due time read as seconds of the day, 64800 when unreadable.
_DUE = (
    r"'^T?([01][0-9]|2[0-3])(?:(:?)([0-5][0-9])"
    r"(?:(:?)([0-5][0-9])(?:[.,]([0-9]{1,6})[0-9]*)?)?)?$'"
)


def due_parsed(expr: str) -> str:
    # RE2 has no back-references: require both separators equal explicitly.
    return (
        f"(coalesce(regexp_matches({expr}, {_DUE}), false) AND "
        f"regexp_extract({expr}, {_DUE}, 2) = regexp_extract({expr}, {_DUE}, 4) "
        f"OR coalesce(regexp_matches({expr}, {_DUE}), false) AND "
        f"regexp_extract({expr}, {_DUE}, 5) = '')"
    )


def due_seconds(expr: str) -> str:
    def g(i: int) -> str:
        return f"regexp_extract({expr}, {_DUE}, {i})"

    def num(i: int) -> str:
        return f"coalesce(TRY_CAST(nullif({g(i)}, '') AS DOUBLE), 0.0)"

    frac = f"coalesce(TRY_CAST(nullif('0.' || {g(6)}, '0.') AS DOUBLE), 0.0)"
    return (
        f"(CASE WHEN {due_parsed(expr)} THEN "
        f"{num(1)} * 3600 + {num(3)} * 60 + {num(5)} + {frac} ELSE 64800.0 END)"
    )
